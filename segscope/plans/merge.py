"""Reload documents into tables that people have edited since.

A field with an accepted edit keeps its edited value, even an empty one. Every
other field follows its document, and keeps the stored value if no document that
passes validation covers it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscope.functions.expressions import RATING_INPUTS
from segscope.operators.edits import apply_to_table, clean_edits, field_registry, final_values, validate_edits
from segscope.plans.imports import documents_to_tables
from segscope.session import materialize
from segscope.sources.documents import shred_cells

MARKET = {
    "sites_low": "int", "sites_high": "int", "sites_nominal": "int", "impl_addressable_pct": "decimal(5,2)",
    "impl_avg_ticket_usd": "decimal(12,2)", "sub_addressable_pct": "decimal(5,2)", "sub_arpu_monthly_usd": "decimal(12,2)",
}
PROFILE_FIELDS = ("display_name", "kp_segment_id", "preliminary", "pain_points")


def rounded(written: Column, spark_type: str) -> Column:
    """A document's number, also a quoted one, rounded half up to the column's scale; other text is null."""
    unit = 1 if spark_type == "int" else 100
    number = written.try_cast("decimal(28,8)") * unit
    return (F.floor(number + Decimal("0.5")) / unit).try_cast(spark_type)


def merged(table: DataFrame, name: str, fresh: DataFrame, winners: DataFrame, key: list[str], fields: list[str]) -> DataFrame:
    """One table with ``fields`` from edits, then documents, then as stored; rows that only documents have are added.

    ``winners`` are the final values of all edited fields, ``fresh`` is the
    table that the documents give, with one row for each ``key``. The column
    ``_edited`` lists the fields taken from edits, ``_stored`` tells old rows from
    added ones.
    """
    # Spark can't foresee how much text the documents hold; no side of these joins is small enough to send whole
    own = winners.where(F.col("table_name") == name)
    edited = own.groupBy(F.col("record_id").alias("id")).agg(F.collect_set("field_name").alias("_edited"))
    j = apply_to_table(table, name, own).join(edited.hint("merge"), "id", "left")
    j = j.join(fresh.select(*key, F.struct(*fields).alias("_new")).hint("merge"), key, "left")
    none = F.array().cast("array<string>")
    j = j.withColumn("_edited", F.coalesce("_edited", none))
    # the edited values are in the columns already
    kept = lambda f: F.array_contains("_edited", f) | F.col("_new").isNull()
    columns = [F.when(kept(c), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c) if c in fields else F.col(c) for c in table.columns]
    j = j.select(*columns, F.array_intersect("_edited", F.array(*map(F.lit, fields))).alias("_edited"), F.lit(True).alias("_stored"))
    added = fresh.join(table.select(*key).distinct().hint("merge"), key, "left_anti")
    added = added.select(*[F.col(c) if c in fresh.columns else F.lit(None).cast(table.schema[c].dataType).alias(c) for c in table.columns], none.alias("_edited"), F.lit(False).alias("_stored"))
    return j.unionByName(added)


def merge_documents(docs: DataFrame, edits: DataFrame, tables: dict[str, DataFrame], codes: list[str], dest: str, as_of: str) -> DataFrame:
    """Write the merged tables, the documents that fail validation with their violations, and missing files to ``dest``.

    Returns a row for each cell with its market values and how many of them are
    edits; a cell that only a document has is new, and ``cell_id`` is null.
    """
    spark = docs.sparkSession
    checked = validate_edits(clean_edits(edits, field_registry(spark)), tables)
    winners = materialize(final_values(checked.where("status = 'accepted'")), "final-values")
    t = documents_to_tables(docs, codes, as_of)
    t["violations"].write.mode("overwrite").parquet(f"{dest}/quarantine")
    t["parsed"].where("status = 'missing'").select("file_name", "ord").write.mode("overwrite").parquet(f"{dest}/missing_files")

    failed = t["violations"].select(F.col("record_key").alias("file_name")).distinct()
    passing = t["parsed"].where("status = 'ok'").join(failed, "file_name", "left_anti")
    numbers = shred_cells(passing, as_written=True)
    numbers = numbers.select("profile_id", "country_code", *[rounded(F.col(c), k).alias(c) for c, k in MARKET.items()])
    cells = t["country_data"].drop(*MARKET).join(numbers.hint("merge"), ["profile_id", "country_code"])
    attributes = [c for c in cells.columns if c.startswith(("typical_", "market_", "bms_", "brands_"))]
    country = merged(tables["country_data"], "country_data", cells, winners, ["profile_id", "country_code"], [*MARKET, *attributes])
    # a document may hold countries that the model doesn't know; they add no cells
    country = country.where(F.col("_stored") | F.col("country_code").isin(codes))
    country = materialize(country, "merged-cells")
    country.drop("_edited", "_stored").write.mode("overwrite").parquet(f"{dest}/country_data")
    profiles = merged(tables["profiles"], "profiles", t["profiles"], winners, ["id"], list(PROFILE_FIELDS))
    profiles.drop("_edited", "_stored").write.mode("overwrite").parquet(f"{dest}/profiles")
    ratings = merged(tables["feasibility"], "feasibility", t["feasibility"], winners, ["profile_id", "country_code", "project_type"], list(RATING_INPUTS))
    ratings.drop("_edited", "_stored").write.mode("overwrite").parquet(f"{dest}/feasibility")
    n = F.size(F.array_intersect("_edited", F.array(*map(F.lit, MARKET))))
    return country.select(F.when(F.col("_stored"), F.col("id")).alias("cell_id"), "profile_id", "country_code", *MARKET, n.alias("kept_edits"))
