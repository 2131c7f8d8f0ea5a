"""Repair of the market and rating tables, with a report of every correction and removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscope.functions.expressions import CONCENTRATIONS, PROJECT_TYPES, RATING_INPUTS, in_range_or_null
from segscope.session import materialize


def permitted(col: str, values: list[str] | tuple[str, ...]) -> Column:
    """The permitted value that the text equals but for case and surrounding white space, else null."""
    plain = lambda x: F.lower(F.regexp_replace(x, r"^\s+|\s+$", ""))
    exact = F.when(F.col(col).isin(*values), F.col(col))
    return F.coalesce(exact, *[F.when(plain(F.col(col)) == plain(F.lit(v)), F.lit(v)) for v in values])


def repaired(table: DataFrame, profiles: DataFrame, key: list[str], fixes: dict[str, Column], needed: list[str]) -> DataFrame:
    """The rows of ``table`` with ``old`` (the columns of ``fixes`` as stored) and ``removed``, why the row must go or null.

    A row goes without a known profile, without a permitted value in a
    ``needed`` column, or if another row has its ``key`` after correction and is
    newer, or as new with a greater id. That row is found by a grouped maximum,
    so a key with many rows isn't sorted in one task.
    """
    known = profiles.select(F.col("id").alias("profile_id"), F.lit(True).alias("_known"))
    old = F.struct(*[F.col(c) for c in fixes]).alias("old")
    rows = table.select(*[fixes[c].alias(c) if c in fixes else F.col(c) for c in table.columns], old).join(known, "profile_id", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown profile_id"))
    for c in needed:
        reason = reason.when(F.col(c).isNull(), F.lit(f"unknown {c}"))
    rows = rows.withColumn("removed", reason)
    best = rows.where("removed is null").groupBy(*key).agg(F.max(F.struct("updated_at", "id")).alias("_best"))
    rows = rows.join(best, key, "left")
    older = F.when(F.col("id") != F.col("_best.id"), F.lit("repeated key"))
    return rows.select(*table.columns, "old", F.coalesce("removed", older).alias("removed"))


def changes(rows: DataFrame, name: str, fields: list[str]) -> DataFrame:
    """A report row for each changed value of a kept row and for each removed row."""
    def as_text(value: Column, field: str) -> Column:
        number = rows.schema[field].dataType.typeName() == "decimal"
        return value.cast("decimal(10,1)").cast("string") if number else value

    def entry(field: str, action: Column, old: Column, new: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), action.alias("action"), old.alias("old_value"), new.alias("new_value"))

    null = F.lit(None).cast("string")
    changed = [
        F.when(
            ~F.col(f"old.{c}").eqNullSafe(F.col(c)),
            entry(c, F.when(F.col(c).isNull(), F.lit("cleared")).otherwise(F.lit("corrected")), as_text(F.col(f"old.{c}"), c), as_text(F.col(c), c)),
        )
        for c in fields
    ]
    found = F.when(F.col("removed").isNull(), F.array_compact(F.array(*changed))).otherwise(F.array(entry("*", F.lit("removed"), null, null)))
    return rows.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.inline(found))


def repair_model(profiles: DataFrame, country_data: DataFrame, feasibility: DataFrame, codes: list[str], dest: str) -> DataFrame:
    """Write both repaired tables and the removed rows with their reasons to ``dest``; return the report."""
    code = {"country_code": permitted("country_code", codes)}
    rating = lambda *cols: {c: in_range_or_null(c, 1, 7) for c in cols}
    plans = {
        "country_data": (country_data, ["profile_id", "country_code"], code | {"market_concentration_value": permitted("market_concentration_value", CONCENTRATIONS)} | rating("bms_penetration_value"), ["country_code"]),
        "feasibility": (feasibility, ["profile_id", "country_code", "project_type"], code | {"project_type": permitted("project_type", PROJECT_TYPES)} | rating(*RATING_INPUTS), ["country_code", "project_type"]),
    }
    report = None
    for name, (table, key, fixes, needed) in plans.items():
        rows = materialize(repaired(table, profiles, key, fixes, needed), f"repaired-{name}")
        rows.where("removed is null").select(*table.columns).write.mode("overwrite").parquet(f"{dest}/{name}")
        # removed rows are kept as they were stored
        stored = [F.col(f"old.{c}").alias(c) if c in fixes else F.col(c) for c in table.columns]
        rows.where("removed is not null").select(*stored, F.col("removed").alias("reason")).write.mode("overwrite").parquet(f"{dest}/removed_{name}")
        part = changes(rows, name, list(fixes))
        report = part if report is None else report.unionByName(part)
    return report
