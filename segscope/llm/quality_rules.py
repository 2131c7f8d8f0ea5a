"""Rules of text quality, kept as a ledger of failure bits.

Every text is measured once. Every rule compares the measurements with its
limit and sets its own bit of ``failed`` where a text breaks it. A policy is a
named, versioned choice of rules, so judging a corpus under another policy, or
asking what each rule of a policy costs, reads the ledger and no text.

Bits are part of the stored ledger: a new rule goes to the end of ``RULES``.

Null, empty and blank texts have no words and fail ``few_words`` alone. Each
row is measured for itself, so repeated rows and ids stay, and an empty table
gives an empty ledger. Words are separated by ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.session import materialize
from segscope.sources.tables import read_table

WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutters", "n_capitals")
WINDOW = 5

_share = lambda part, whole, percent: 100 * F.col(part) > percent * F.col(whole)
#: Name and failing condition of each rule; its place is its bit.
RULES: tuple[tuple[str, Callable[[], Column]], ...] = (
    ("few_words", lambda: F.col("n_words") < 10),
    ("repeated_passages", lambda: _share("n_repeat_words", "n_words", 20)),
    ("symbols", lambda: _share("n_symbols", "n_words", 10)),
    ("stutter", lambda: _share("n_stutters", "n_words", 10)),
    ("capitals", lambda: _share("n_capitals", "word_chars", 50)),
    ("repeated_lines", lambda: _share("n_dup_lines", "n_lines", 30)),
    ("long_words", lambda: _share("word_chars", "n_words", 10_000)),
)


@dataclass(frozen=True)
class Policy:
    """The rules that a text must keep, under a name and a version."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << [name for name, _ in RULES].index(rule) for rule in self.rules)


POLICIES = (
    Policy("web_text", 1, ("few_words", "repeated_passages")),
    Policy("web_text", 2, ("few_words", "repeated_passages", "symbols", "stutter", "capitals", "long_words")),
)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of words found twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(number) == len(words):
        return 0
    runs = ids
    for length in range(2, window + 1):
        # a run's number and the next word's make the number of the longer run
        runs = runs[:-1] * len(number) + ids[length - 1 :]
        _, runs, counts = np.unique(runs, return_inverse=True, return_counts=True)
        if len(counts) == len(runs):
            return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[runs] > 1)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for a UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.decode("utf-8", "replace")) - len(text) + len(text.translate(None, WHITE)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(bytes.__eq__, words, words[1:])),
        len(text) - len(text.translate(None, CAPITALS)),
    )


def ledger(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, its measurements and ``failed``, the bits of the rules it breaks."""

    def measured(batches):
        for b in batches:
            rows = np.array([measure(t.as_py() or b"") for t in b["_text"]], np.int64).reshape(-1, len(MEASURES))
            kept = [b[i] for i in range(b.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(kept + [pa.array(c) for c in rows.T], [*keep, *MEASURES])

    rows = docs.select(*keep, F.col("text").cast("binary").alias("_text"))
    schema = ", ".join([f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep] + [f"{m} long" for m in MEASURES])
    bits = [F.when(fails(), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, fails) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return rows.mapInArrow(measured, schema).withColumn("failed", failed.cast("long"))


def broken(policy: Policy) -> Column:
    """The bits of the policy's rules that a row of the ledger breaks."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask).cast("long"))


def rule_names(bits: Column) -> Column:
    return F.array_compact(F.array(*[F.when(bits.bitwiseAND(F.lit(1 << i)) != 0, F.lit(name)) for i, (name, _) in enumerate(RULES)]))


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy costs: (rule, n_failed, n_only).

    ``n_only`` counts the rows that would be kept without the rule. The ledger
    is counted by its bits first, which leaves at most 2 to the number of rules.
    """
    counts = rows.groupBy(broken(policy).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(Policy("", 0, (r,)).mask).cast("long").alias("bit")) for r in policy.rules]))
    each = counts.select("bits", "n", rules.alias("r")).select("bits", "n", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only"),
    )


def document_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements of every document, whether it passes the first and the latest policy, and the rules it breaks."""
    rows = materialize(ledger(read_table(spark, sf_dir, "documents")), "rule-ledger")
    first, latest = POLICIES[0], POLICIES[-1]
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (broken(first) != 0).alias("base_failed"), (broken(latest) == 0).alias("kept"),
        F.array_join(rule_names(F.col("failed")), ",").alias("broken_rules"), "failed",
    )
