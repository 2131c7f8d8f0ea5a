"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Words of a corpus are compared through an index of letter sequences (grams) of
variable length. From each letter of a word, the gram is the shortest one that
is rare among the words: a dictionary of frequent grams tells when to go on. A
gram depends on its own letters only, so an edit affects no gram but those that
hold it, and two words one edit apart share all others. Every word is stored
under all its grams. It is looked up under its rarest ones, just so many that no
edit affects them all. Gram, length of the word and place in it must agree; then
the exact edit distance decides.

The dictionary holds grams of more than ``LIST_WORDS`` words, or a higher number
in a large vocabulary, which bounds it to ``MAX_GRAMS`` entries of each length.

Words are runs of Latin letters (A-Z, a-z, À-ÿ); only A-Z is lower-cased. Null
texts have no words, repeated rows count each time, and an empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.session import materialize

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
LIST_WORDS = 300
MAX_GRAMS = 200_000
#: Letters of the shortest and the longest gram; one of eight fills a 64-bit number.
SHORTEST, LONGEST = 2, 8
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
_MASKS = [np.uint64(((1 << 8 * n) - 1) << 8 * (8 - n)) for n in range(9)]
_END = 1


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of every word in the texts, lower-cased."""

    def counted(batches):
        seen: Counter[str] = Counter()

        def rows():
            lower: Counter[str] = Counter()
            for word, n in seen.items():
                lower[word.translate(_LOWER)] += n
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(lower.keys(), pa.string()), pa.array(lower.values(), pa.int64())], ["word", "n"])

        for b in batches:
            for text in b["text"]:
                seen.update(WORD.findall(text.as_py() or ""))
                if len(seen) > 200_000:
                    yield rows()
        yield rows()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Letters:
    """The letters of many words in one row, each word closed by an end mark."""

    def __init__(self, words: list[str]):
        text = "".join([w + chr(_END) for w in words]).encode("latin-1")
        self.letters = np.frombuffer(text, np.uint8)
        ends = np.flatnonzero(self.letters == _END)
        self.starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)
        self.sizes = ends - self.starts
        self.word = np.repeat(np.arange(len(words)), self.sizes + 1)
        self.place = np.arange(len(text)) - self.starts[self.word]
        padded = np.concatenate([self.letters, np.zeros(8, np.uint8)]).astype(np.uint64)
        # the eight letters from each one on, the first in the highest byte
        self.ahead = np.zeros(len(text), np.uint64)
        for i in range(8):
            self.ahead |= padded[i : i + len(text)] << np.uint64(8 * (7 - i))
        self.left = self.sizes[self.word] + 1 - self.place

    def grams(self, length: int) -> np.ndarray:
        return self.ahead[self.left >= length] & _MASKS[length]


def odd_letters(words: list[str]) -> np.ndarray:
    """A bit for each letter, set if it occurs an odd number of times; letters 64 apart share one."""
    x = Letters(words)
    return np.bitwise_xor.reduceat(np.uint64(1) << (x.letters % 64).astype(np.uint64), x.starts).view(np.int64)


def gram_counts(words: DataFrame) -> DataFrame:
    """(gram, n): how often each gram that another letter could follow occurs in ``words``."""

    def counted(batches):
        for b in batches:
            letters = Letters(b["word"].to_pylist())
            for length in range(SHORTEST, LONGEST):
                grams, n = np.unique(letters.grams(length), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])

    return words.select("word").mapInArrow(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame, list_words: int = LIST_WORDS, max_grams: int = MAX_GRAMS) -> tuple[np.ndarray, np.ndarray]:
    """The dictionary: frequent grams in order, and their counts."""
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    # a length has at most one gram for each letter, so no more than max_grams of them can be above this
    least = max(list_words, letters // max_grams)
    found = gram_counts(words).where(F.col("n") > least).toPandas()
    grams = found["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], found["n"].to_numpy(np.int64)[order]


def decompose(words: list[str], grams: np.ndarray, counts: np.ndarray, longer: int) -> tuple[np.ndarray, ...]:
    """(word number, gram, place, letters, count in the dictionary) of every gram of each word.

    With ``longer`` 1, the grams are those shared with words of one more letter.
    """
    x = Letters(words)
    # grams of half a word leave room for others that no edit of theirs affects
    limit = np.minimum(np.minimum(x.left, LONGEST), ((x.sizes + longer) // 2 + 1)[x.word])
    size = np.full(len(x.left), SHORTEST)
    n = np.zeros(len(x.left), np.int64)
    starts = going = np.flatnonzero(x.left >= SHORTEST)
    for length in range(SHORTEST, LONGEST + 1):
        gram = x.ahead[going] & _MASKS[length]
        at = np.searchsorted(grams, gram) % max(1, len(grams))
        known = grams[at] == gram if len(grams) else np.zeros(len(gram), bool)
        n[going] = np.where(known, counts[at], 0) if len(grams) else 0
        going = going[known & (limit[going] > length)]
        size[going] = length + 1
    size = size[starts]
    return x.word[starts], x.ahead[starts] & np.array(_MASKS)[size], x.place[starts], size, n[starts]


def untouched(word: np.ndarray, gram: np.ndarray, place: np.ndarray, size: np.ndarray, n: np.ndarray, longer: int) -> np.ndarray:
    """Rows of ``decompose`` to look up: of each word, the rarest grams of which one edit leaves at least one as it is."""
    order = np.lexsort((place, gram, n, word))
    word, place, end = word[order], place[order], (place + size)[order]
    # what all grams up to this one have in common; words are kept apart by adding multiples of a large number
    apart = word * (int(end.max(initial=0)) + 1)
    last_start = np.maximum.accumulate(place + apart) - apart
    first_end = apart - np.maximum.accumulate(apart - end + int(end.max(initial=0))) + int(end.max(initial=0))
    # a letter changes or goes, or one comes between two letters
    enough = first_end - last_start <= longer
    before = np.concatenate([[False], enough[:-1] & (word[1:] == word[:-1])])
    return order[~before]


def near_words(words: DataFrame, list_words: int = LIST_WORDS, max_grams: int = MAX_GRAMS) -> DataFrame:
    """(a, b) for every two of the distinct ``words`` (of three letters or more) that are one edit apart, once or more."""
    # the words are few bytes but much work
    spread = words.select("word").repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    grams, counts = frequent_grams(spread, list_words, max_grams)

    def keyed(stored: bool):
        def rows(batches):
            for b in batches:
                for at in range(0, b.num_rows, 5000):
                    part = b["word"][at : at + 5000]
                    texts = part.to_pylist()
                    sizes, odd = np.array([len(t) for t in texts], np.int64), odd_letters(texts)
                    for longer in (0,) if stored else (0, 1):
                        found = decompose(texts, grams, counts, longer)
                        take = slice(None) if stored else untouched(*found, longer)
                        word, gram, place = (column[take] for column in found[:3])
                        # in a word with one more letter, a gram after that letter stands one place further on
                        for shift in range(longer + 1):
                            where = (sizes[word] + longer) << 32 | place + shift
                            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(where), pa.array(odd[word]), part.take(pa.array(word))], ["gram", "place", "letters", "word"])

        return spread.mapInArrow(rows, "gram long, place long, letters long, word string")

    a, b = keyed(False).withColumnRenamed("word", "a"), keyed(True).withColumnRenamed("word", "b")
    once = (F.octet_length("a") < F.octet_length("b")) | (F.col("a") < F.col("b"))
    # an edit changes how often two letters occur at most, which is quicker to see than the distance
    alike = F.bit_count(a["letters"].bitwiseXOR(b["letters"])) <= 2
    # Spark takes the grams to be few, as the words are few bytes, and would send them all to every task
    return a.join(b.hint("merge"), ["gram", "place"]).where(alike & once & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for every word of ``forms`` (word, form): the end of its chain of forms, which has no circle."""
    links = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = links.join(after.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step = materialize(step, "forms")
        if step.where("moved").isEmpty():
            return links
        links = step.drop("moved")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word with at least so many letters and occurrences.

    ``form`` is the most frequent word one edit away (of equals, the first in
    code-point order) if it occurs at least twice as often as the word;
    ``root`` is where the forms lead in the end, or the word itself.
    """
    words = materialize(word_counts(docs).where((F.col("n") >= min_count) & (F.length("word") >= min_letters)), "words")
    pairs = near_words(words).distinct()
    pairs = materialize(pairs.union(pairs.select("b", "a")), "near-words")
    # the vocabulary grows with the texts, so no join sends it whole
    other = words.select(F.col("word").alias("b"), F.col("n").alias("other_n")).hint("merge")
    best = pairs.join(other, "b").groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("other_n"), F.col("b"))).alias("best")
    )
    chosen = -F.col("best.col1") >= 2 * F.col("n")
    rows = words.join(best.hint("merge"), "word", "left").select(
        "word", F.when(chosen, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, -F.col("best.col1")).alias("form_n")
    )
    rows = materialize(rows, "variants")
    roots = last_forms(rows.where("form is not null"))
    return rows.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
