"""Benchmark items that occur in documents, word for word or with edits.

An item occurs where a passage is at most ``1 - SIMILARITY`` of the item's words
away in word edits (insert, delete, replace). Words are lower-cased runs of
characters other than ASCII white space, without punctuation.

1. Every window of an item's length that holds enough word pairs of such items
   goes on. An edit costs the window two pairs at most (an insertion breaks one
   and pushes one out), so this loses nothing. Windows may start before their
   first pair, as edits can spoil all pairs of a passage's opening.
2. The CGK embedding writes window and item out by a random walk: each step
   emits the current word and moves on or stays by a random bit of that word
   and step. Walks that an edit has parted soon meet again, so edit distance
   becomes Hamming distance.
3. Samples of the walk's steps are compared with those of the items; enough
   walks and samples are drawn that a passage at the edit limit is met with
   probability ``RECALL``.
4. The exact edit distance to the best passage around the window decides.

Items are taken in blocks of ``BLOCK_ITEMS``, each compared with all documents,
so memory doesn't grow with the benchmark. Items of fewer than five words allow
no edit, so they are found word for word only. An item of a single word is no
passage and is never reported. Null texts have no words. An item that occurs
in several rows of one id is reported for each row; empty tables give no rows.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.session import map_batches
from segscope.sources.tables import read_table

SIMILARITY = 0.8
RECALL = 0.99
MIN_WORDS = 2
BLOCK_ITEMS = 10_000
SAMPLE = 3
#: The least share of walk steps at which a passage at the edit limit still agrees with its item, nine times in ten.
AGREEMENT = 0.45
WALKS = 8
_PUNCTUATION = string.punctuation.encode()


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(None, _PUNCTUATION).split()


def passage_distance(item: list[int], text: list[int]) -> tuple[int, int, int]:
    """Fewest word edits between ``item`` and any passage of ``text``, and that passage's start and end."""
    row = [(0, j) for j in range(len(text) + 1)]
    for i, word in enumerate(item, 1):
        last, row = row, [(i, row[0][1])]
        for j, other in enumerate(text):
            a, b, c = last[j], last[j + 1], row[j]
            best = (a[0] + (word != other), a[1])
            if b[0] + 1 < best[0]:
                best = (b[0] + 1, b[1])
            if c[0] + 1 < best[0]:
                best = (c[0] + 1, c[1])
            row.append(best)
    end = min(range(len(row)), key=lambda j: (row[j][0], -j))
    return row[end][0], row[end][1], end


class ItemIndex:
    """The sampled walks of a block of items, and what is needed to search a text for them."""

    def __init__(self, items: list[tuple[int, bytes]], similarity: float = SIMILARITY, recall: float = RECALL):
        self.number: dict[bytes, int] = {}
        self.items: list[tuple[int, list[int]]] = []
        self.similarity = similarity
        by_length = defaultdict(list)
        for key, text in items:
            words = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            if len(words) >= MIN_WORDS:
                by_length[len(words)].append(len(self.items))
                self.items.append((key, words))
        self.size = len(self.number) + 2
        self.pairs = np.unique(np.array([a * self.size + b for _, w in self.items for a, b in zip(w, w[1:])], np.int64))
        # (1 - p^SAMPLE)^tables <= 1 - recall
        tables = math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT**SAMPLE))
        self.samples = -(-tables // WALKS)
        self.lengths = sorted(by_length)
        self.tables, self.held = {}, {}
        for n in self.lengths:
            held = by_length[n]
            # which pairs occur in items of this length
            self.held[n] = np.isin(self.pairs, [a * self.size + b for i in held for a, b in zip(self.items[i][1], self.items[i][1][1:])])
            table = defaultdict(list)
            for column in self.keys(np.array([self.items[i][1] for i in held]), n).T:
                for i, key in zip(held, column.tolist()):
                    table[key].append(i)
            self.tables[n] = table

    def edits(self, n: int) -> int:
        return int((1 - self.similarity) * n + 1e-9)

    def keys(self, windows: np.ndarray, n: int) -> np.ndarray:
        """One key for each row of word numbers and each sample of each walk."""
        rng = np.random.default_rng(n)
        padded, rows, found = np.pad(windows, ((0, 0), (0, 1))), np.arange(len(windows)), []
        for walk in range(WALKS):
            at, steps = np.zeros(len(windows), np.int64), []
            for salt in rng.integers(1, 1 << 62, 2 * n).tolist():
                word = padded[rows, at]
                steps.append(word)
                at = np.minimum(n, at + ((word + 1) * (salt | 1) >> 37 & 1))
            steps = np.stack(steps, 1)
            for k in range(self.samples):
                key = np.full(len(windows), walk * self.samples + k)
                for i in rng.choice(2 * n, SAMPLE, replace=False):
                    key = key * self.size + steps[:, i]
                found.append(key)
        return np.stack(found, 1)

    def windows(self, n: int, places: np.ndarray) -> np.ndarray:
        """Every start from which a window of ``n`` words holds enough of the pairs at ``places``.

        Edits can spoil all pairs of a passage's first words, two an edit, so
        the places before a window's first pair are starts as well.
        """
        least = max(1, n - 1 - 2 * self.edits(n))
        earlier = np.arange(len(places))  # how many pairs lie before a window's first one
        before = np.concatenate([[-1], places])[:-1]
        starts, found = places, []
        for _ in range(2 * self.edits(n) + 1):
            good = (starts > before) & (np.searchsorted(places, starts + n - 1) - earlier >= least)
            starts, before, earlier = starts[good], before[good], earlier[good]
            found.append(starts)
            starts = starts - 1
        return np.sort(np.concatenate(found))

    def search(self, texts: list[bytes | None]) -> list[tuple[int, int, int, int, int, float]]:
        """(text's place, item key, first word, end, edits, similarity): the best passage for every item that occurs in a text."""
        if not self.items:
            return []
        known, gap = self.number.get, [0] * (2 * self.lengths[-1])
        words, starts, ends = list(gap), [], []
        for text in texts:
            starts.append(len(words))
            words += map(known, words_of(text), repeat(0))
            ends.append(len(words))
            words += gap  # no window reaches into two texts
        words, firsts, lasts = np.array(words, np.int64), np.array(starts), np.array(ends)
        places = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
        pairs = words[places] * self.size + words[places + 1]
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        places, pairs = places[self.pairs[at] == pairs], at[self.pairs[at] == pairs]
        best: dict[tuple, tuple] = {}
        for n in self.lengths:
            found, table, edits, tried = self.windows(n, places[self.held[n][pairs]]), self.tables[n], self.edits(n), {}
            owner = np.searchsorted(firsts, found, side="right") - 1
            found = found[(owner >= 0) & (found < lasts[owner])]  # no passage starts between texts
            for at in range(0, len(found), 1 << 14):
                part = found[at : at + (1 << 14)]
                for start, keys in zip(part.tolist(), self.keys(words[part[:, None] + np.arange(n)], n).tolist()):
                    for i in {i for key in keys if key in table for i in table[key]}:
                        # one comparison covers every passage that starts up to 2 * edits words later
                        if tried.get(i, -n) + 2 * edits >= start:
                            continue
                        tried[i] = start
                        text, item = int(np.searchsorted(firsts, start, side="right")) - 1, self.items[i][1]
                        first = max(starts[text], start - 2 * edits)
                        passage = words[first : min(ends[text], start + n + 3 * edits)].tolist()
                        if len(set(item).difference(passage)) > edits:
                            continue
                        distance, a, z = passage_distance(item, passage)
                        if distance <= edits and ((text, i) not in best or distance < best[text, i][4]):
                            a, z = first + a - starts[text], first + z - starts[text]
                            best[text, i] = (text, self.items[i][0], a, z, distance, 1 - distance / n)
        return list(best.values())


def leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(doc_id, item_id, first_word, end_word, edits, similarity) for every item that occurs in a row of ``docs``."""
    kind, item_kind = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = f"doc_id {kind}, item_id {item_kind}, first_word int, end_word int, edits int, similarity double"
    found = docs.sparkSession.createDataFrame([], schema)
    items = benchmark.where("item_id is not null and text is not null").select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator()
    while block := [(r[0], bytes(r[1])) for r in islice(items, BLOCK_ITEMS)]:
        found = found.union(map_batches(rows, _search(docs.sparkSession.sparkContext.broadcast(sorted(block)), similarity, recall), schema))
    return found


def _search(block, similarity: float, recall: float):
    def search(batches):
        index = ItemIndex(block.value, similarity, recall)
        known = index.number.get
        for b in batches:
            out = []
            for at in range(0, b.num_rows, 5000):
                part = b.slice(at, 5000)
                ids = part["doc_id"].to_pylist()
                out += [(ids[i], *x) for i, *x in index.search(part["text"].to_pylist())]
            columns = list(zip(*out)) or [()] * 6
            types = [b["doc_id"].type, None, pa.int32(), pa.int32(), pa.int32(), pa.float64()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "first_word", "end_word", "edits", "similarity"])

    return search


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that occurs in a document, with its place and edits."""
    return leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
