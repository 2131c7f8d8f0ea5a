"""Token ids of a corpus as raw binary shards, with constant-time access by document id.

A store is a folder:

* ``<name>.ids``: the ids of consecutive documents, little-endian, without any
  frame; 2 bytes each if the vocabulary allows it, else 4.
* ``<name>.mph``: a minimal perfect hash from document keys to (shard, offset,
  count); a key's hash says which of the index files holds it.
* ``manifest.json``: the width of an id, and the files in order, each shard
  with the number of ids before it.

Documents lie in ascending order of id, nulls first. Rows that repeat an id are
all kept, in the order of their texts' hashes, and keyed (id, 0), (id, 1), ...
Null texts are empty; every document ends with the end id. Tasks that are tried
again write new files; the manifest names those of the tries that counted.
Folders may be in any file system that Arrow can open.
"""

from __future__ import annotations

import json
import os
import unicodedata
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.llm.perfect_hash import PerfectHash
from segscope.session import map_batches, materialize, work_dir
from segscope.sources.tables import read_table

END_ID = 1
KEYS_PER_INDEX = 1_000_000
REMEMBERED_WORDS = 300_000
_TAIL = b".,;:!?#$%&*)"


def _open(folder: str):
    return arrow_fs.FileSystem.from_uri(folder)


def _put(folder: str, name: str, data: bytes) -> None:
    files, path = _open(folder)
    with files.open_output_stream(f"{path}/{name}") as out:
        out.write(data)


def _get(folder: str, name: str) -> bytes:
    files, path = _open(folder)
    with files.open_input_stream(f"{path}/{name}") as data:
        return data.read()


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins tokens across white space.

    Most words of a corpus are repeats, so their ids are remembered. A new word
    made of letters only goes straight to the tokenizer's model; any other goes
    through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4")
        self.end = np.array([END_ID], self.dtype).tobytes()
        self.known: dict[bytes, bytes] = {}
        # byte-level vocabularies write a byte that isn't printable as a character from 256 on
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.shown = {b: 256 + i for i, b in enumerate(hidden)}

    def _ids(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            ids = [t.id for t in self.tokenizer.model.tokenize(word.decode("latin-1").translate(self.shown))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self.dtype).tobytes()

    def _word(self, word: bytes) -> bytes:
        stem = word.rstrip(_TAIL)
        if stem != word and stem[-1:].isalpha():
            found = self.known.get(stem)
            if found is None:
                found = self.known[stem] = self._ids(stem)
            tail = word[len(stem) :]
            found += self.known[tail] if tail in self.known else self._word(tail)
        else:
            found = self._ids(word)
        self.known[word] = found
        return found

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a UTF-8 text and the end id, as they lie in a shard."""
        text = text or b""
        words = (text if b"<|" in text else text.lower()).split()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        try:
            return b"".join(map(self.known.__getitem__, words)) + self.end
        except KeyError:
            known, new = self.known, self._word
            return b"".join([known[w] if w in known else new(w) for w in words]) + self.end


@lru_cache(2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def write(docs: DataFrame, tokenizer_json: str, folder: str) -> DataFrame:
    """Writes ``doc_id`` and ``text`` of every row to ``folder`` (new or empty) and returns the keys (doc_id, copy)."""
    spark = docs.sparkSession
    files, path = _open(folder)
    files.create_dir(path, recursive=True)
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def shard(batches):
        encoder, number, name = _encoder(shared.value), TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.ids"
        files, path = _open(folder)
        out, offset, last, copy = None, 0, None, 0
        for b in batches:
            ids, starts, counts, copies = b["doc_id"].to_pylist(), [], [], []
            out = out or files.open_output_stream(f"{path}/{name}", buffer_size=1 << 20)
            for key, text in zip(ids, b["text"]):
                data = encoder.encode(text.as_py())
                out.write(data)
                # null ids count down from -1 beside id 0
                copy = (copy - 1 if last is None and copy < 0 else -1) if key is None else copy + 1 if key == last and copy >= 0 else 0
                last = key
                n = len(data) // encoder.dtype.itemsize
                starts.append(offset)
                counts.append(n)
                copies.append(copy)
                offset += n
            yield pa.RecordBatch.from_pydict({
                "doc_id": b["doc_id"], "copy": pa.array(copies, pa.int64()), "shard": pa.array([number] * len(ids), pa.int32()),
                "file": pa.array([name] * len(ids)), "offset": pa.array(starts, pa.int64()), "count": pa.array(counts, pa.int64()),
            })
        if out:
            out.close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    entries = materialize(map_batches(rows, shard, "doc_id long, copy long, shard int, file string, offset long, count long"), "token-entries")

    shards = entries.groupBy("shard", "file").agg(F.sum("count").alias("ids"), F.count(F.lit(1)).alias("keys")).orderBy("shard").collect()
    parts = max(1, -(-sum(s["keys"] for s in shards) // KEYS_PER_INDEX))

    def index(part: pa.Table) -> pa.Table:
        c = {k: part[k].to_numpy() for k in ("id", "copy", "shard", "offset", "count")}
        name = f"{uuid.uuid4().hex}.mph"
        _put(folder, name, PerfectHash.build(c["id"], c["copy"], c["shard"], c["offset"], c["count"]).to_bytes())
        return pa.table({"part": part["part"][:1], "file": [name]})

    keyed = entries.select(_part(parts), F.coalesce("doc_id", F.lit(0)).alias("id"), "copy", "shard", "offset", "count")
    indexes = keyed.groupBy("part").applyInArrow(index, "part int, file string").collect()
    starts = np.cumsum([0, *(s["ids"] for s in shards)]).tolist()
    _put(folder, "manifest.json", json.dumps({
        "bytes_per_id": _width(tokenizer_json),
        "shards": {s["shard"]: [s["file"], start] for s, start in zip(shards, starts)},
        "parts": parts,
        "indexes": {r["part"]: r["file"] for r in indexes},
    }).encode())
    return entries.select("doc_id", "copy")


def _width(tokenizer_json: str) -> int:
    return _encoder(tokenizer_json).dtype.itemsize


def _part(parts: int):
    return F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0)), "copy"), F.lit(parts)).cast("int").alias("part")


def read(keys: DataFrame, folder: str) -> DataFrame:
    """(doc_id, copy, start, ids) for each key (doc_id, copy) that the store holds.

    ``start`` is the number of ids in all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    manifest = json.loads(_get(folder, "manifest.json"))
    width, parts = np.dtype(f"<u{manifest['bytes_per_id']}"), manifest["parts"]

    def locate(batches):
        opened: tuple = (None, None)
        for b in batches:
            part, ids, copies = b["part"].to_numpy(), b["id"].to_numpy(), b["copy"].to_numpy()
            for p in np.unique(part).tolist():
                if opened[0] != p:
                    opened = (p, PerfectHash.from_bytes(_get(folder, manifest["indexes"][str(p)]))) if str(p) in manifest["indexes"] else (p, None)
                if opened[1] is None:
                    continue
                at = np.flatnonzero(part == p)
                held, slots = opened[1].find(ids[at], copies[at])
                at, slots = pa.array(at[held]), slots[held]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": b["doc_id"].take(at), "copy": b["copy"].take(at), "shard": pa.array(slots["shard"].astype(np.int32)),
                    "offset": pa.array(slots["offset"].astype(np.int64)), "count": pa.array(slots["count"].astype(np.int64)),
                })

    def payload(batches):
        files, path = _open(folder)
        opened: tuple = (None, None)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                b, starts, found = whole.slice(at, 1000), [], []
                for shard, offset, count in zip(b["shard"].to_pylist(), b["offset"].to_pylist(), b["count"].to_pylist()):
                    name, before = manifest["shards"][str(shard)]
                    if opened[0] != shard:
                        opened = (shard, files.open_input_file(f"{path}/{name}"))
                    raw = opened[1].read_at(count * width.itemsize, offset * width.itemsize)
                    starts.append(before + offset)
                    found.append(np.frombuffer(raw, width).astype("<u4").tobytes())
                yield pa.RecordBatch.from_pydict({"doc_id": b["doc_id"], "copy": b["copy"], "start": pa.array(starts, pa.int64()), "ids": pa.array(found, pa.binary())})

    rows = keys.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("id"), "copy", _part(parts))
    places = rows.repartition("part").sortWithinPartitions("part").mapInArrow(locate, "doc_id long, copy long, shard int, offset long, count long")
    places = places.repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset")
    return places.mapInArrow(payload, "doc_id long, copy long, start long, ids binary")


def digest(found: DataFrame) -> DataFrame:
    """Where each document's ids lie, how many they are, and their checksum."""
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"), "copy")


def write_and_read(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Writes a new store under the session's shared folder and reads every document back.

    ``tokenizer`` is the path of a tokenizer file, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        text = f.read()
    folder = f"{work_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex[:12]}"
    return digest(read(write(docs, text, folder), folder))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the token ids of every document, reads them back, and tells where and what they are."""
    return write_and_read(read_table(spark, sf_dir, "documents"))
