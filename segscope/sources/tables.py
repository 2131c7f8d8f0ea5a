"""Readers for the market model tables stored as Parquet.

Every table lives in one folder as ``<name>.parquet``. Readers return lazy
DataFrames, so column pruning and predicate pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The four tables an editing team changes, plus the dimensions and feeds around them.
MODEL_TABLES = ("profiles", "country_data", "feasibility", "feasibility_descriptions")
ALL_TABLES = MODEL_TABLES + (
    "countries",
    "segment_catalog",
    "profile_docs",
    "market_estimates",
    "saved_selections",
    "patch_requests",
    "scenario_overrides",
    "edits",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily scan one table of the model folder."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one model folder: ``Tables(spark, d).profiles``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        return self[name]
