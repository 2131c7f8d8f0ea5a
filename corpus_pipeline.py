"""From raw documents to token files: quality, near duplicates, benchmark leaks, mixing, tokens.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``documents``. Rows without an id can't be named by a
stage that compares documents, so those stages keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.llm import decontamination, mixing, near_duplicates, quality, token_files
from segscope.session import materialize
from segscope.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier, fitted on the labelled ones, rejects."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality.score(docs, model, keep=COLUMNS).where("score >= 0.5").select(*COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    others = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return docs.select(*COLUMNS).join(others, "doc_id", "left_anti").select(*COLUMNS)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    found = decontamination.leaks(docs, read_table(spark, sf_dir, "benchmark"))
    found = materialize(found.select("doc_id").distinct(), "leaks")
    return docs.select(*COLUMNS).join(found, "doc_id", "left_anti").select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mixes the sources by weight; a document comes up to twice, and a cut one is shorter."""
    drawn = mixing.draw(docs.select(*COLUMNS), (5, 2, 1))
    return mixing.mixed(drawn, list(COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))


def token_store(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and tells where each document lies in them."""
    return token_files.write_and_read(docs)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", distinct_documents),
    ("benchmark leaks", without_leaks),
    ("mixing", mixed_sources),
    ("token files", token_store),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
