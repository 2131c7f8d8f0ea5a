"""Text quality classifier: a factorisation machine over hashed words, structure and metadata.

A text becomes a sparse vector: its distinct lower-cased words, hashed into
``WORD_BUCKETS`` weights, and one indicator per structure statistic or metadata
column (``BINS`` levels each). The machine scores every pair of features
through low-rank factors; the identity sum_{i<j} <v_i, v_j> x_i x_j =
(|sum x_i v_i|^2 - sum x_i^2 |v_i|^2) / 2 makes that linear in the text.

Null and empty texts count as texts without words and get the score of their
structure; null metadata has a level of its own. Rows repeat freely: each is
scored alone. Without labelled rows the model is zero and every score is 0.5.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.session import map_batches
from segscope.sources.tables import read_table

WORD_BUCKETS = 1 << 16
BINS = 10
FACTORS = 8
#: At most so many labelled texts are fitted; more hardly change the weights.
MAX_EXAMPLES = 6000

_SHARES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()?-", b"!#$%&*+/<=>@[\\]^_`{|}~", b"\n")
STATISTICS = len(_SHARES) + 4
_SHARE_EDGES = np.array([1e-9, 0.003, 0.01, 0.03, 0.06, 0.1, 0.2, 0.4, 0.7])


def encode(text: bytes | None, metadata: tuple = ()) -> tuple[np.ndarray, int]:
    """Feature numbers of one UTF-8 text, and how many of them are words."""
    text = text or b""
    words = text.lower().split()
    distinct = set(words)
    n = max(1, len(text))
    shares = [(len(text) - len(text.translate(None, chars))) / n for chars in _SHARES]
    shares.append(len(distinct) / max(1, len(words)))
    lines = text.split(b"\n")
    shares.append(1 - len(set(lines)) / len(lines))
    levels = np.searchsorted(_SHARE_EDGES, shares).tolist()
    levels += [min(BINS - 1, int(np.log2(1 + len(words)) / 1.6)), min(BINS - 1, n // max(1, len(words)) // 2)]
    levels += [BINS - 1 if x is None else min(BINS - 2, int(np.log2(1 + abs(float(x))) / 2)) for x in metadata]
    extra = [WORD_BUCKETS + i * BINS + x for i, x in enumerate(levels)]
    return np.array([crc32(w) % WORD_BUCKETS for w in distinct] + extra, np.int32), len(distinct)


def weights(n: int, n_words: int) -> np.ndarray:
    """Feature values: the words share length one, each statistic weighs one half."""
    x = np.full(n, 0.5, np.float32)
    x[:n_words] = 1 / np.sqrt(max(1, n_words))
    return x


class FactorisationMachine:
    def __init__(self, n_features: int, factors: int = FACTORS, seed: int = 7):
        self.bias = 0.0
        self.linear = np.zeros(n_features, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (n_features, factors)).astype(np.float32)

    def margin(self, ids: np.ndarray, x: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The raw score, the scaled factors and their sum."""
        scaled = self.factors[ids] * x[:, None]
        total = scaled.sum(0)
        return self.bias + float(self.linear[ids] @ x + 0.5 * (total @ total - (scaled * scaled).sum())), scaled, total

    def score(self, ids: np.ndarray, n_words: int) -> float:
        raw = self.margin(ids, weights(len(ids), n_words))[0]
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))

    def fit(self, examples: list[tuple[np.ndarray, int, int]], epochs: int = 5, rate: float = 0.1, decay: float = 1e-5):
        """Adagrad on the log loss; both classes weigh the same in total."""
        rng = np.random.default_rng(11)
        positive = sum(y for _, _, y in examples)
        share = [len(examples) / (2 * max(1, c)) for c in (len(examples) - positive, positive)]
        g_bias, g_linear, g_factors = 1.0, np.ones_like(self.linear), np.ones_like(self.factors)
        for _ in range(epochs):
            for i in rng.permutation(len(examples)):
                ids, n_words, y = examples[i]
                x = weights(len(ids), n_words)
                raw, scaled, total = self.margin(ids, x)
                d = np.float32((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y) * share[y])
                g = d * x + decay * self.linear[ids]
                g_linear[ids] += g * g
                self.linear[ids] -= rate * g / np.sqrt(g_linear[ids])
                g = d * x[:, None] * (total - scaled) + decay * self.factors[ids]
                g_factors[ids] += g * g
                self.factors[ids] -= rate * g / np.sqrt(g_factors[ids])
                g_bias += d * d
                self.bias -= float(rate * d / np.sqrt(g_bias))
        return self


def fit(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("n_chars",), max_examples: int = MAX_EXAMPLES) -> FactorisationMachine:
    """Fits on the texts whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    With more than ``max_examples`` labels, those with the smallest id hashes are used.
    """
    chosen = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), *[F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata)]).join(F.broadcast(chosen), "doc_id")

    def features(batches):
        for b in batches:
            meta = list(zip(*[b[f"m{i}"].to_pylist() for i in range(len(metadata))])) or [()] * b.num_rows
            coded = [encode(t, m) for t, m in zip(b["text"].to_pylist(), meta)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": b["doc_id"].cast(pa.string()),
                "ids": pa.array([x.tobytes() for x, _ in coded], pa.binary()),
                "n_words": pa.array([n for _, n in coded], pa.int32()),
                "quality": b["quality"],
            })

    found = map_batches(rows, features, "doc_id string, ids binary, n_words int, quality int").collect()
    found.sort(key=lambda r: (r.doc_id, bytes(r.ids)))
    model = FactorisationMachine(WORD_BUCKETS + BINS * (STATISTICS + len(metadata)))
    if not found:
        model.factors[:] = 0
        return model
    return model.fit([(np.frombuffer(r.ids, np.int32), r.n_words, r.quality) for r in found])


def score(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ("n_chars",), keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, and ``score`` in 0..1, higher for better texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"k{i}" for i in range(len(keep))]
    # a text that is kept goes to the workers once
    at = names[keep.index("text")] if "text" in keep else "text"
    texts = [] if "text" in keep else [F.col("text").cast("binary").alias("text")]
    rows = docs.select(*[F.col(c).alias(k) for c, k in zip(keep, names)], *texts, *[F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata)])

    def scored(batches):
        machine = shared.value
        for b in batches:
            meta = list(zip(*[b[f"m{i}"].to_pylist() for i in range(len(metadata))])) or [()] * b.num_rows
            scores = [machine.score(*encode(t.as_py(), m)) for t, m in zip(b[at].cast(pa.binary()), meta)]
            yield pa.RecordBatch.from_arrays([*[b[k] for k in names], pa.array(scores, pa.float64())], [*names, "score"])

    schema = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in names)
    out = map_batches(rows, scored, f"{schema}, score double")
    return out.select(*[F.col(k).alias(c) for c, k in zip(keep, names)], "score")


def learned_from(doc_id: Column) -> Column:
    """True for the two thirds of ids whose labels may be learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document; a third of the ids is held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(learned_from(F.col("doc_id")))
    scores = score(docs, fit(docs, labels))
    return scores.select(
        "doc_id",
        F.coalesce(~learned_from(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
