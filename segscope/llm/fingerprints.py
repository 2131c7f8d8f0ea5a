"""SimHash fingerprints and a search for all of them within a Hamming radius, in DataFrame operations only.

A text's terms are its pairs of neighbouring words (lower-cased, between white
space). Each term's 64-bit hash votes on the bits of the fingerprint with the
term's length as its weight, so long, rare words say more than short, common
ones. A bit is set if more than half of the weight wants it. Equal texts have
equal fingerprints; null, empty and blank texts have none of the bits set.

The search cuts fingerprints into radius + 2 blocks. Two fingerprints within
the radius agree on two blocks at least, so one table for each pair of blocks,
keyed by their bits, holds every match of a query.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Votes are added up two to a long: 32 sums hold 64 bits, with room for 2^31 characters.
_LANES = 0x0000000100000001


def terms(text: Column) -> Column:
    """Array of (first, second) words; the second is null for a text of one word."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t-\\r]+"), lambda w: w != "")
    later = F.when(F.size(words) > 1, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1)))).otherwise(F.array(F.lit(None).cast("string")))
    pairs = F.arrays_zip(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(1))).alias("first"), later.alias("second"))
    return F.when(F.size(words) > 0, pairs)


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the ``fingerprint`` (a long) of every distinct value of ``keys``, which must identify a text.

    Other columns may have any name.
    """
    rows = texts.select(*keys, F.inline_outer(terms(F.col(text))).alias("_first", "_second"))
    weight = F.length("_first") + F.coalesce(F.length("_second"), F.lit(0))
    voted = rows.select(*keys, F.xxhash64("_first", "_second").alias("_hash"), F.coalesce(weight, F.lit(0)).cast("long").alias("_weight"))
    votes = voted.groupBy(*keys).agg(
        F.sum("_weight").alias("_all"),
        *[F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(_LANES)) * F.col("_weight")).alias(f"_v{i}") for i in range(32)],
    )
    bits = F.lit(0).cast("long")
    for i in range(32):
        low, high = F.col(f"_v{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"_v{i}", 32)
        for bit, share in ((i, low), (i + 32, high)):
            mask = (1 << bit) - (1 << 64 if bit == 63 else 0)
            bits = bits.bitwiseOR(F.when(share * 2 > F.col("_all"), F.lit(mask).cast("long")).otherwise(F.lit(0).cast("long")))
    return votes.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def _block_keys(fingerprint: Column, radius: int) -> Column:
    """The keys of a fingerprint in the table of each pair of blocks."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for table, pair in enumerate(combinations(range(blocks), 2)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in pair)
        mask -= (1 << 64) if mask >> 63 else 0
        keys.append(F.struct(F.lit(table).alias("table"), fingerprint.bitwiseAND(F.lit(mask).cast("long")).alias("bits")))
    return F.array(*keys)


def within_radius(queries: DataFrame, stored: DataFrame, radius: int = 3) -> DataFrame:
    """(query, match, bits) for all distinct fingerprints of ``stored`` within ``radius`` bits of each of ``queries``.

    Both have a column ``fingerprint``; nulls match nothing.
    """
    if not 0 <= radius <= 14:
        raise ValueError("the radius must be from 0 to 14")
    left = queries.where("fingerprint is not null").select(F.col("fingerprint").alias("query")).distinct()
    right = stored.where("fingerprint is not null").select(F.col("fingerprint").alias("match")).distinct()
    left = left.select("query", F.inline(_block_keys(F.col("query"), radius)))
    right = right.select("match", F.inline(_block_keys(F.col("match"), radius)))
    bits = F.bit_count(left["query"].bitwiseXOR(right["match"]))
    near = left.join(right, (left["table"] == right["table"]) & (left["bits"] == right["bits"]) & (bits <= radius))
    return near.select("query", "match", F.bit_count(F.col("query").bitwiseXOR(F.col("match"))).alias("bits")).distinct()
