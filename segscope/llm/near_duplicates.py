"""SimHash near-duplicates, joined through Golay codewords.

A 64-bit fingerprint is cut into four segments of 16 bits. When two
fingerprints differ in at most 3 bits, some segment is equal while the next one
(the first follows the last) differs in at most one bit: if every equal segment
were followed by one with two errors or more, at least 4 bits would differ.

One error is bridged by the perfect binary Golay code: each 23-bit word lies
within 3 bits of exactly one codeword. A segment, padded with zeros, is stored
under the index of its own codeword and looked up under the indices of all
words one bit away, which are at most six. So a join on (segment number, equal
segment, codeword index) finds every pair, and the distance decides.

Equal fingerprints are joined once. A fingerprint has fewer than 44,000
possible neighbours within 3 bits, however many texts there are, so the links
grow with the input and not with the square of a group.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.llm.components import smallest_reachable
from segscope.session import map_batches, materialize
from segscope.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENT = 16
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code of length 23.
GENERATOR = 0b101011100011


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text; 0 without words. A shorter text is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every row, the 64 bits as a signed long."""

    def hashed(batches):
        for b in batches:
            bits = np.array([simhash(t.as_py(), shingle_words) for t in b["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return map_batches(rows, hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp long")


def _remainders(words: np.ndarray) -> np.ndarray:
    """The words as polynomials over two elements, modulo the generator."""
    left = words.astype(np.int32)
    for bit in range(22, 10, -1):
        left ^= ((left >> bit) & 1) * np.int32(GENERATOR << (bit - 11))
    return left


@lru_cache(1)
def _errors() -> np.ndarray:
    """For each of the 2048 remainders, the only error of at most 3 bits that leaves it."""
    patterns = np.array([sum(1 << i for i in c) for n in range(4) for c in combinations(range(23), n)], np.int32)
    table = np.zeros(2048, np.int32)
    table[_remainders(patterns)] = patterns
    return table


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword nearest to each 23-bit word."""
    return (words ^ _errors()[_remainders(words)]) >> 11


def search_keys(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For uint64 fingerprints: the 4 keys each is stored under, and the 4 x 17 it is looked up under (with repeats)."""
    segments = np.stack([(fp >> np.uint64(SEGMENT * i)) & np.uint64(0xFFFF) for i in range(4)], 1).astype(np.int64)
    following = np.roll(segments, -1, axis=1)
    near = following[:, :, None] ^ np.array([0, *(1 << i for i in range(SEGMENT))])
    index = codeword_index((near << 7).astype(np.int32)).astype(np.int64)
    keys = (np.arange(4)[None, :, None] << 28) | (segments[:, :, None] << 12) | index
    return keys[:, :, 0], keys.reshape(len(fp), -1)


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) for every two rows of ``prints`` (node, fp; no fp twice) within ``max_bits`` (3 at most)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("four segments find fingerprints within 3 bits")

    def keyed(stored: bool):
        def rows(batches):
            for b in batches:
                fp = b["fp"].to_numpy(zero_copy_only=False)
                for at in range(0, len(fp), 4096):
                    part = fp[at : at + 4096]
                    keys = search_keys(part.view(np.uint64))[0 if stored else 1]
                    row = np.repeat(np.arange(len(part)), keys.shape[1])
                    pairs = np.unique(np.stack([row, keys.ravel()], 1), axis=0) if not stored else np.stack([row, keys.ravel()], 1)
                    take = pa.array(pairs[:, 0] + at)
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1]), b["node"].take(take), b["fp"].take(take)], ["key", "node", "fp"])

        return prints.select("node", "fp").mapInArrow(rows, f"key long, node {prints.schema['node'].dataType.simpleString()}, fp long")

    a, b = keyed(True).toDF("key", "a", "fa"), keyed(False).toDF("key", "b", "fb")
    # a pair is met from both ends; either end may be the one that finds it
    close = (F.col("fa") != F.col("fb")) & (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits)
    return a.join(b, (a["key"] == b["key"]) & close).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` bits. Null, empty and blank texts have fingerprint 0 and are
    linked like any other. Rows that repeat an id are fingerprinted each; a row
    with a null id belongs to its group but never names it.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    groups = prints.groupBy("fp").agg(F.min("doc_id").alias("node"))
    roots = smallest_reachable(links(groups.where("node is not null"), max_bits))
    named = groups.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def hex_digits(fp: str = "fp"):
    return F.lpad(F.lower(F.hex(fp)), 16, "0")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", hex_digits().alias("fingerprint"), "component_id")
