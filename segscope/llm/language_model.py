"""A word bigram model with deleted interpolation, counted and scored on the whole corpus.

P(word | previous) mixes three estimates: count(previous, word) / count(previous),
count(word) / all, and one share for each known word and the unknown one. The
mixture weights depend on how often the previous word occurs (a bucket for each
power of two). A tenth of the training texts is deleted from the counts, and
expectation-maximisation finds the weights that explain it best.

Counts are exact and never gathered in one place. Texts are dealt into chunks of
about ``CHUNK_MB``. A chunk asks for the counts of its distinct words and pairs
once, as sorted 64-bit hashes; every shard of the hash range adds up what all
chunks have counted and answers each. A frequent word is one number in each
chunk, so it never burdens a task.

Words are runs of characters other than ASCII white space, with A-Z lower-cased;
each text ends with an end token. Null and empty texts are an end token alone.
Without training texts every probability is that of the unknown word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.llm.perfect_hash import spread
from segscope.session import materialize
from segscope.sources.tables import read_table

CHUNK_MB = 12
#: Steps of the logarithm (base 2) to which the estimates of held-out tokens are rounded before the weights are learned.
STEPS = 4
END_HASH = 0x5BD1E9955BD1E995


def _zip(values: np.ndarray) -> bytes:
    return len(values).to_bytes(8, "little") + pa.compress(values.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def _unzip(data: bytes, kind: str = "<u8") -> np.ndarray:
    if not data:
        return np.empty(0, kind)
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little") * 8, codec="zstd"), kind)


def _packed(docs: DataFrame, train: Column, tune: Column, chunks: int) -> DataFrame:
    """(chunk, data): compressed Arrow tables of texts; those to tune on have chunks of their own, from ``chunks`` on."""
    place = F.xxhash64("doc_id", F.length("text"))
    chunk = F.when(train & tune, chunks + F.pmod(place, F.lit(-(-chunks // 8)))).otherwise(F.pmod(place, F.lit(chunks)))
    rows = docs.select(chunk.cast("int").alias("chunk"), "doc_id", train.alias("train"), F.coalesce("text", F.lit("")).alias("text"))

    def pack(batches):
        for b in batches:
            table = pa.Table.from_batches([b])
            number = b["chunk"].to_numpy()
            order = np.argsort(number, kind="stable")
            cuts = np.flatnonzero(np.r_[True, np.diff(number[order]) != 0, True]) if len(order) else []
            found = []
            for a, z in zip(cuts[:-1], cuts[1:]):
                sink = pa.BufferOutputStream()
                part = table.take(pa.array(order[a:z])).drop_columns(["chunk"])
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_table(part)
                found.append((int(number[order[a]]), sink.getvalue().to_pybytes()))
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([c for c, _ in found], pa.int32()), "data": pa.array([d for _, d in found], pa.binary())})

    return rows.mapInArrow(pack, "chunk int, data binary")


class Chunk:
    """The tokens of some texts, their distinct words and pairs, and a sorted array of the hashes of both."""

    def __init__(self, packed: pa.Table):
        table = pa.concat_tables([pa.ipc.open_stream(d.as_buffer()).read_all() for d in packed["data"]]).combine_chunks()
        self.doc_id = table["doc_id"]
        split = pc.ascii_split_whitespace(pc.ascii_lower(table["text"])).combine_chunks()
        lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        words, codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        doc = np.repeat(np.arange(len(lengths)), lengths)
        blank = pc.index(words, pa.scalar("", words.type)).as_py()
        if blank >= 0:
            doc, codes = doc[codes != blank], codes[codes != blank]
        self.sizes = np.bincount(doc, minlength=len(lengths)) + 1
        self.starts = np.cumsum(self.sizes) - self.sizes
        n, end = len(words) + 1, len(words)
        self.word = np.full(int(self.sizes.sum()), end)
        self.word[np.arange(len(codes)) + doc] = codes
        self.previous = np.roll(self.word, 1)
        self.previous[self.starts] = end
        hashes = np.array([*(xxhash.xxh64_intdigest(w.as_buffer() if len(w.as_buffer()) else b"") for w in words), END_HASH], np.uint64)
        pairs, self.pair = np.unique(self.previous * n + self.word, return_inverse=True)
        # odd hashes are words, even ones pairs
        keys = np.r_[hashes | np.uint64(1), spread(hashes[pairs // n] * np.uint64(3) + hashes[pairs % n]) & ~np.uint64(1)]
        order = np.argsort(keys)
        self.keys, self.n_words = keys[order], n
        self.place = np.empty(len(keys), np.int64)
        self.place[order] = np.arange(len(keys))
        self.trained = np.repeat(np.nan_to_num(table["train"].to_numpy().astype(float)), self.sizes)

    def counts(self) -> np.ndarray:
        """For each hash, how often the chunk's training texts hold it."""
        n = len(self.keys) - self.n_words
        own = np.r_[np.bincount(self.word, self.trained, self.n_words), np.bincount(self.pair, self.trained, n)]
        out = np.empty(len(own), np.uint64)
        out[self.place] = own.astype(np.uint64)
        return out

    def looked_up(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token, the counts of its pair, its previous word and itself."""
        found = answers[self.place].astype(float)
        return found[self.n_words :][self.pair], found[self.previous], found[self.word]


def _answers(replies: pa.Table, column: str) -> np.ndarray:
    rows = sorted(zip(replies["shard"].to_pylist(), replies[column].to_pylist()))
    return np.concatenate([_unzip(data) for _, data in rows]) if rows else np.empty(0, np.uint64)


def count(packed: DataFrame, chunks: int) -> DataFrame:
    """The shards' answers to each chunk: (chunk, shard, counts, deleted), and in chunk -1 the shard's numbers of words.

    ``deleted`` are the counts without the texts to tune on, for those texts' chunks.
    """

    def ask(table: pa.Table) -> pa.Table:
        part, number = Chunk(table), table["chunk"][0].as_py()
        counts = part.counts()
        cuts = np.searchsorted(part.keys, np.array([(i << 64) // chunks for i in range(1, chunks)], np.uint64))
        keys, counts = np.split(part.keys, cuts), np.split(counts, cuts)
        return pa.table({
            "shard": pa.array(range(chunks), pa.int32()), "chunk": pa.array([number] * chunks, pa.int32()),
            "keys": pa.array([_zip(np.diff(k, prepend=np.uint64(0))) for k in keys], pa.binary()), "counts": pa.array([_zip(c) for c in counts], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        numbers = table["chunk"].to_pylist()
        keys = [np.cumsum(_unzip(k.as_py()), dtype=np.uint64) for k in table["keys"]]
        own = np.concatenate([_unzip(c.as_py()) for c in table["counts"]]).astype(float)
        sizes = list(map(len, keys))
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, own, len(found))
        rest = total - np.bincount(at, own * np.repeat(np.array(numbers) >= chunks, sizes), len(found))
        word = (found & np.uint64(1)).astype(bool)
        at = np.split(at, np.cumsum(sizes)[:-1])
        return pa.table({
            "chunk": pa.array([*numbers, -1], pa.int32()), "shard": pa.array([table["shard"][0].as_py()] * (len(numbers) + 1), pa.int32()),
            "counts": pa.array([*(_zip(total[i].astype(np.uint64)) for i in at), b""], pa.binary()),
            "deleted": pa.array([*(_zip(rest[i].astype(np.uint64)) if n >= chunks else b"" for n, i in zip(numbers, at)), b""], pa.binary()),
            **{name: pa.array([0] * len(numbers) + [int(value)], pa.int64()) for name, value in (
                ("types", (total[word] > 0).sum()), ("tokens", total[word].sum()), ("deleted_types", (rest[word] > 0).sum()), ("deleted_tokens", rest[word].sum()))},
        })

    asked = packed.groupBy("chunk").applyInArrow(ask, "shard int, chunk int, keys binary, counts binary")
    return asked.groupBy("shard").applyInArrow(answer, "chunk int, shard int, counts binary, deleted binary, types long, tokens long, deleted_types long, deleted_tokens long")


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.log2(context + 1).astype(np.int64)


def _shares(pair: np.ndarray, context: np.ndarray, word: np.ndarray, types: int, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Pair and word estimates, as multiples of an unknown word's share."""
    return pair / np.maximum(context, 1) * (types + 1), word / max(tokens, 1) * (types + 1)


def learn_weights(cells: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights (bucket, 3) by expectation-maximisation.

    ``cells`` has a row (bucket, pair estimate, word estimate, tokens) for each
    kind of held-out token. Buckets without any get the even mixture.
    """
    weights = np.full((64, 3), 1 / 3)
    if not len(cells):
        return weights
    bucket, n = cells[:, 0].astype(int), cells[:, 3]
    parts = np.c_[cells[:, 1:3], np.ones(len(cells))]
    for _ in range(rounds):
        mixed = parts * weights[bucket]
        mixed *= (n / mixed.sum(1))[:, None]
        # one token shared evenly keeps every weight above zero
        sums = np.stack([np.bincount(bucket, mixed[:, i], 64) for i in range(3)], 1) + 1 / 3
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def log_probabilities(docs: DataFrame, train: Column, tune: Column) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities).

    Texts where ``train`` holds are counted; of them, those where ``tune`` holds
    also teach the mixture weights. ``base_score`` uses single words, with 0.1
    added to each count.
    """
    train, tune = F.coalesce(train, F.lit(False)), F.coalesce(tune, F.lit(False))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks = 1 + size // (CHUNK_MB * 1_000_000)
    packed = _packed(docs, train, tune, chunks)
    replies = materialize(count(packed, chunks), "word-counts")
    sums = replies.where("chunk = -1").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("types", "tokens", "deleted_types", "deleted_tokens")]).first()
    replies = replies.where("chunk >= 0").select("chunk", "shard", "counts", "deleted")

    def held_out(texts: pa.Table, replies: pa.Table) -> pa.Table:
        pair, context, word = Chunk(texts).looked_up(_answers(replies, "deleted"))
        shares = _shares(pair, context, word, sums.deleted_types, sums.deleted_tokens)
        code = _bucket(context)
        for x in shares:
            code = code * 1024 + np.where(x > 0, np.clip(np.round(np.log2(np.maximum(x, 1e-30)) * STEPS) + 400, 1, 1023), 0).astype(np.int64)
        code, n = np.unique(code, return_counts=True)
        return pa.table({"code": code, "n": n})

    tuned = packed.where(F.col("chunk") >= chunks).groupBy("chunk").cogroup(replies.where(F.col("chunk") >= chunks).groupBy("chunk")).applyInArrow(held_out, "code long, n long")
    cells = np.array([(r.code, r.n) for r in tuned.groupBy("code").agg(F.sum("n").alias("n")).collect()], np.int64).reshape(-1, 2)
    steps = np.stack([cells[:, 0] >> 10 & 1023, cells[:, 0] & 1023], 1)
    weights = learn_weights(np.c_[cells[:, 0] >> 20, np.where(steps > 0, 2.0 ** ((steps - 400) / STEPS), 0), cells[:, 1]])
    types, tokens = sums.types, sums.tokens

    def scored(texts: pa.Table, replies: pa.Table) -> pa.Table:
        part = Chunk(texts)
        pair, context, word = part.looked_up(_answers(replies, "counts"))
        of_pair, of_word = _shares(pair, context, word, types, tokens)
        w = weights[_bucket(context)]
        score = np.log10((w[:, 0] * of_pair + w[:, 1] * of_word + w[:, 2]) / (types + 1))
        base = np.log10((word + 0.1) / (tokens + 0.1 * (types + 1)))
        total = lambda x: np.add.reduceat(x, part.starts)
        return pa.table({
            "doc_id": part.doc_id, "n_tokens": part.sizes.astype(np.int64), "n_known": total((word > 0).astype(np.int64)),
            "train_tokens": np.full(len(part.sizes), tokens, np.int64), "base_score": total(base), "score": total(score),
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return packed.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(scored, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model that a tenth of them is held out from."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    found = log_probabilities(read_table(spark, sf_dir, "documents"), remainder != 0, remainder == 1)
    return found.select("doc_id", F.coalesce(remainder == 0, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
