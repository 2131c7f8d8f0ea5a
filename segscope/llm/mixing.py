"""Mixing sources to target weights, in DataFrame operations only.

A source's share of the mix follows its weight, but no source is taken more
than ``max_repeats`` times over; what it can't give goes to the others by
weight. Its documents are laid out in a random but fixed order, as often as the
target needs, and words are taken from the front until the target is met. So a
source meets its target to the word, one document may be cut, and a document is
taken once more than another at most.

The documents taken are dealt to ``2 ** levels`` output shards by a splitting
tree. Each node halves its documents; how many of each source go left is a draw
from the multivariate hypergeometric distribution, as if all documents had been
shuffled together, though only counts are handled. Each shard then owns one run
of every source's random order, and shuffles its documents on its own.

Every draw comes from a hash of the ids and the seed, so reruns agree. Null
texts have no words; documents without words are never taken. Null sources are
one source, the last. Rows that repeat an id are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segscope.sources.tables import read_table

#: Every source's random order is cut into 2^RANGE_BITS ranges, each summed and sorted by itself.
RANGE_BITS = 12
LEVELS = 4
SPACE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(bare == "", F.lit(0)).otherwise(F.size(F.split(bare, "[ \\t-\\r]+"))).cast("long")


def targets(sources: DataFrame, total_share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Adds ``target`` (words, a double) to ``sources`` (source_no, weight, source_size).

    A source gets level x weight, or its cap where that is less. With the
    sources in order of cap / weight, the level is the largest quotient of the
    words that the sources before leave and the weight that is still to serve.
    """
    cap = F.col("source_size") * float(max_repeats)
    order = Window.orderBy(cap / F.col("weight"), "source_no")
    left = F.sum("source_size").over(Window.partitionBy()) * total_share - F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    serve = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return sources.withColumn("_level", left / serve).withColumn("target", F.least(cap, F.max("_level").over(Window.partitionBy()) * F.col("weight"))).drop("_level")


def _hypergeometric(total: str, kind: str, drawn: str, uniform: str) -> str:
    """SQL for a draw: of ``drawn`` out of ``total`` items, how many are among the ``kind`` marked ones.

    Adds up the odds over nine deviations around the mean and stops at ``uniform`` of their sum.
    """
    mean = f"({drawn} * 1D * {kind} / greatest({total}, 1))"
    spread = f"(9 * sqrt({mean} * (1 - {kind} * 1D / greatest({total}, 1))) + 9)"
    lo = f"greatest(0L, {drawn} - ({total} - {kind}), cast({mean} - {spread} as bigint))"
    hi = f"least({kind}, {drawn}, cast({mean} + {spread} as bigint))"
    odds = f"(({kind} - k) * 1D * ({drawn} - k) / ((k + 1D) * ({total} - {kind} - {drawn} + k + 1)))"
    step = f"a.w * {odds} as w, a.s + a.w as s"
    return f"""element_at(transform(transform(array(sequence({lo}, {hi})), r -> struct(r as r,
        aggregate(r, struct(1D as w, 0D as s), (a, k) -> struct({step}), a -> a.s) as whole)), t ->
        aggregate(t.r, struct(1D as w, 0D as s, t.r[0] as x), (a, k) -> struct({step}, if(a.s < {uniform} * t.whole, k, a.x) as x), a -> a.x)), 1)"""


def split_quotas(quotas: DataFrame, levels: int = LEVELS, seed: int = 0) -> DataFrame:
    """(shard, source_no, n) from ``quotas`` (source_no, n), the number of documents that each source gives."""
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("source_no", F.col("n").cast("long").alias("n")))).alias("quotas")).select(F.lit(0).alias("shard"), "quotas")
    for level in range(levels):
        uniform = f"((xxhash64({seed}, {level}, shard, q.source_no) & 4503599627370495L) / 4503599627370496D)"
        draw = _hypergeometric("s.total", "q.n", "s.half", uniform)
        total = "aggregate(quotas, 0L, (t, q) -> t + q.n)"
        left = f"""aggregate(quotas, struct({total} as total, {total} div 2 as half, cast(array() as array<bigint>) as taken), (s, q) ->
            element_at(transform(array({draw}), x -> struct(s.total - q.n as total, s.half - x as half, array_append(s.taken, x) as taken)), 1), s -> s.taken)"""
        nodes = nodes.withColumn("taken", F.expr(left)).select(F.inline(F.expr("""array(
            struct(shard * 2 as shard, zip_with(quotas, taken, (q, x) -> struct(q.source_no as source_no, x as n)) as quotas),
            struct(shard * 2 + 1 as shard, zip_with(quotas, taken, (q, x) -> struct(q.source_no as source_no, q.n - x as n)) as quotas))""")))
    return nodes.select("shard", F.inline("quotas"))


def draw(docs: DataFrame, weights: tuple[float, ...], total_share: float = 1.5, max_repeats: int = 2, levels: int = LEVELS, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with what the mix takes of it.

    Adds ``size`` (words), ``source_size``, ``target`` (of its source) and
    ``draws``, an array of (copy, words, shard), which replace columns of these
    names. ``weights`` go to the sources in order of code points, again and again.
    """
    docs = docs.drop("size", "source_size", "target", "draws")
    sized = docs.withColumn("size", word_count(F.col("text"))).withColumn("_order", F.xxhash64("doc_id", F.lit(seed), "size"))
    sized = sized.withColumn("_range", F.shiftright("_order", 64 - RANGE_BITS))
    ranges = sized.groupBy("source", "_range").agg(F.sum("size").alias("_words"), F.sum((F.col("size") > 0).cast("long")).alias("_docs"))
    by_code_point = Window.orderBy(F.col("source").asc_nulls_last())
    sources = ranges.groupBy("source").agg(F.sum("_words").alias("source_size"), F.sum("_docs").alias("_source_docs"))
    sources = sources.withColumn("source_no", F.row_number().over(by_code_point) - 1)
    sources = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights)))
    sources = targets(sources, total_share, max_repeats).withColumn("_take", F.round("target").cast("long"))
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_words", "_docs")])
    ranges = ranges.alias("r").join(sources.alias("s"), F.expr("r.source <=> s.source")).drop(sources["source"])

    inside = Window.partitionBy("source", "_range").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("_at", F.coalesce(F.sum("size").over(inside), F.lit(0))).withColumn("_nth", F.coalesce(F.sum((F.col("size") > 0).cast("long")).over(inside), F.lit(0)))
    known = ranges.withColumnsRenamed({"source": "_source", "_range": "_its_range"})
    placed = placed.join(known, F.expr("source <=> _source and _range = _its_range")).drop("_source", "_its_range")
    taken = [F.greatest(F.lit(0), F.least("size", F.col("_take") - F.col("_words_before") - F.col("_at") - F.col("source_size") * c)) for c in range(max_repeats)]
    copies = F.filter(F.array(*[
        F.struct(F.lit(c).alias("copy"), words.cast("long").alias("words"), (F.col("_docs_before") + F.col("_nth") + F.col("_source_docs") * c).alias("nth")) for c, words in enumerate(taken)
    ]), lambda d: d["words"] > 0)
    placed = placed.withColumn("_copies", copies)

    # the number of documents a source gives follows from the ranges: those before the cut, and the cut one's rank
    slim = placed.select("source_no", F.inline("_copies")).groupBy("source_no").agg(F.count(F.lit(1)).alias("n"))
    shards = split_quotas(slim, levels, seed)
    ends = shards.withColumn("end", F.sum("n").over(Window.partitionBy("source_no").orderBy("shard")))
    ends = ends.groupBy("source_no").agg(F.transform(F.array_sort(F.collect_list(F.struct("shard", "end"))), lambda x: x["end"]).alias("_ends"))
    dealt = placed.join(ends, "source_no", "left").withColumn("draws", F.transform(
        "_copies", lambda d: F.struct(d["copy"].alias("copy"), d["words"].alias("words"), F.size(F.filter("_ends", lambda e: e <= d["nth"])).alias("shard"))))
    return dealt.select(*docs.columns, "size", "source_size", "target", "draws")


def mixed(drawn: DataFrame, columns: list[str], seed: int = 0) -> DataFrame:
    """One row for each draw: ``columns`` of the document, its text cut if it was, grouped by shard and shuffled within.

    A large shard may take several tasks, each with a range of its random order.
    """
    rows = drawn.select(*columns, "size", F.inline("draws").alias("_copy", "_words", "_shard"))
    head = F.array_join(F.slice(F.split(F.btrim("text", F.lit(SPACE)), "[ \\t-\\r]+"), F.lit(1), F.col("_words").cast("int")), " ")
    rows = rows.withColumn("text", F.when(F.col("_words") < F.col("size"), head).otherwise(F.col("text")))
    rows = rows.withColumn("_place", F.xxhash64("doc_id", "_copy", F.lit(seed + 1)))
    return rows.repartitionByRange("_shard", "_place").sortWithinPartitions("_shard", "_place").select(*columns)


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix by the weights 5, 2, 1 takes, at half again the corpus's size."""
    found = draw(read_table(spark, sf_dir, "documents").select("doc_id", "text", "source"), (5, 2, 1))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda t, d: t + d["words"])
    return found.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.transform("draws", lambda d: d["shard"]).alias("shards"))
