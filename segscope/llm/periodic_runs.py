"""Passages of a text that repeat a sequence of words back to back.

A run of period q is a stretch of words in which words q apart are equal, q is
the smallest such distance, and no neighbouring word continues it. Runs are
reported from ``MIN_REPEATS`` periods and ``MIN_WORDS`` words on.

A run of period q agrees with itself, shifted by q, over its length less q. So
periods of one size, from a power of two up to the next, share a least overlap,
which is at least as long as the longest of them. Word sequences of that length
are the seeds: inside a run, the next place of a seed is exactly one period
further on, because a nearer one would give the run a smaller period. Only
neighbouring places of a seed are compared, and never all of them. Each seed is
extended both ways along its lag, and a table of the furthest word covered at
each lag skips the other seeds of the same run.

Words are separated by ASCII white space. Null, empty and blank texts have no
words and no runs. Each row is searched for itself, so repeated rows and ids
stay, and an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_REPEATS = 4
MIN_WORDS = 6


def find_runs(words: list, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period; ``min_repeats`` is 3 or more."""
    if min_repeats < 3:
        raise ValueError("seeds as long as a period need three repeats")
    n = len(words)
    number: dict = {}
    ids = [number.setdefault(w, len(number)) for w in words]
    if len(number) == n:
        return []
    found = []
    # grams numbers the sequence of `length` words from each word on
    grams, length, least = np.array(ids, np.int64), 1, 1
    while max(min_words, min_repeats * least) <= n:
        longest = 2 * least - 1
        seed = min(max(min_words, min_repeats * q) - q for q in range(least, longest + 1))
        while 2 * length <= seed:
            grams = _joined(grams, length)
            length *= 2
        seeds = _joined(grams, seed - length) if seed > length else grams
        order = np.argsort(seeds, kind="stable")
        lags = np.diff(order)
        same = np.diff(seeds[order]) == 0
        if not same.any():
            break
        near = np.flatnonzero(same & (lags >= least) & (lags <= longest))
        covered: dict[int, int] = {}
        for at, lag in sorted(zip(order[near].tolist(), lags[near].tolist())):
            if at < covered.get(lag, 0):
                continue
            start, end = at, at + seed
            while start and ids[start - 1] == ids[start - 1 + lag]:
                start -= 1
            while end + lag < n and ids[end] == ids[end + lag]:
                end += 1
            covered[lag] = end
            if end + lag - start >= max(min_words, min_repeats * lag):
                found.append((start, end + lag - start, lag))
        least *= 2
    return sorted(found, key=lambda r: (r[0], r[2]))


def _joined(grams: np.ndarray, shift: int) -> np.ndarray:
    """Numbers of the longer sequences made of each sequence and the one ``shift`` words on."""
    pairs = grams[: len(grams) - shift] * (int(grams.max()) + 1) + grams[shift:]
    return np.unique(pairs, return_inverse=True)[1].astype(np.int64)


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats: of each run, the first period stays."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [w for w, inside in zip(words, np.cumsum(edges).tolist()) if not inside]


def periodic_runs(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, its ``runs`` (start, length, period; in words) and its ``collapsed`` text.

    The collapsed text joins the words that stay by one space.
    """

    def search(batches):
        for b in batches:
            runs, texts = [], []
            for text in b["_text"]:
                words = (text.as_py() or b"").split()
                runs.append(find_runs(words))
                texts.append(b" ".join(collapsed(words, runs[-1]) if runs[-1] else words).decode("utf-8", "replace"))
            runs = pa.array([[{"start": s, "length": n, "period": q} for s, n, q in r] for r in runs], run)
            yield pa.RecordBatch.from_arrays([b[i] for i in range(b.num_columns - 1)] + [runs, pa.array(texts, pa.string())], [*keep, "runs", "collapsed"])

    run = pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))
    rows = docs.select(*keep, F.col("text").cast("binary").alias("_text"))
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(search, f"{schema}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
