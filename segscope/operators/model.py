"""Cleaning the model tables into the shape every report reads.

Rules shared by all reports:

* a cell (``country_data`` row) counts when its ``profile_id`` is a profile and
  its ``country_code`` is exactly one of the country codes;
* a repeated natural key keeps the row with the latest ``updated_at``, then the
  greatest row ``id``;
* a rating counts when its ``project_type`` is exactly ``implementation`` or
  ``subscription``; rating values outside 1..7 are treated as missing.

Deduplication is an aggregation (``max_by`` over ``(updated_at, id)``), not a
window, so Spark combines map-side and a key repeated millions of times never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscope.functions.expressions import PROJECT_TYPES, RATING_INPUTS, in_range_or_null

CELL_VALUE_COLUMNS = (
    "sites_nominal",
    "impl_addressable_pct",
    "impl_avg_ticket_usd",
    "sub_addressable_pct",
    "sub_arpu_monthly_usd",
)
_TYPES = dict(zip(CELL_VALUE_COLUMNS, ("int", "decimal(5,2)", "decimal(12,2)", "decimal(5,2)", "decimal(12,2)")))


def latest_per_key(df: DataFrame, keys: list[str], order=("updated_at", "id")) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple."""
    cols = [c for c in df.columns]
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(winner.alias("_w")).select("_w.*")


def profile_ids(profiles: DataFrame) -> DataFrame:
    return profiles.select(F.col("id").alias("profile_id"))


def clean_cells(country_data: DataFrame, profiles: DataFrame, codes: list[str]) -> DataFrame:
    """Cells of known profiles in known countries, one per (profile_id, country_code)."""
    c = country_data.where(F.col("country_code").isin(codes))
    c = c.join(profile_ids(profiles), "profile_id", "left_semi")
    return latest_per_key(c, ["profile_id", "country_code"])


def bound_ratings(df: DataFrame) -> DataFrame:
    """Ratings outside 1..7 become null."""
    return df.withColumns({k: in_range_or_null(k, 1, 7) for k in RATING_INPUTS})


def clean_ratings(feasibility: DataFrame, profiles: DataFrame, codes: list[str]) -> DataFrame:
    """Ratings of known profiles, countries and project types, one per natural key."""
    r = feasibility.where(F.col("country_code").isin(codes) & F.col("project_type").isin(*PROJECT_TYPES))
    r = r.join(profile_ids(profiles), "profile_id", "left_semi")
    r = latest_per_key(r, ["profile_id", "country_code", "project_type"])
    return bound_ratings(r)


def profile_facts(
    profiles: DataFrame,
    country_data: DataFrame | None,
    feasibility: DataFrame | None,
    codes: list[str],
    cell_columns: tuple[str, ...] = CELL_VALUE_COLUMNS,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """One wide row per profile with its deduplicated cells and ratings as columns.

    Profiles, cells and ratings are unioned and grouped by profile id once: the
    group drops orphan cells and ratings, picks each country's latest cell and
    each (country, project type)'s latest rating with ``max_by``, and keeps the
    profile's ``ord``. This single shuffle replaces a semi-join, two
    deduplications and a join back to the profiles.

    Columns: ``profile_id``, ``ord``, ``cell_<i>`` (struct of ``cell_columns``,
    null without a cell) for the i-th code, and ``rate_<i>_<type>`` (struct of
    the five ratings, null without a row). A report that needs no cells or no
    ratings passes None for that table, which then isn't scanned; its columns
    are null. ``by`` names columns of all given tables that tell several
    versions of the model apart: there is a row per version and profile.
    """
    cell_type = "struct<" + ",".join(
        f"{c}:{country_data.schema[c].dataType.simpleString() if country_data is not None else _TYPES[c]}" for c in cell_columns
    ) + ">"
    rate_type = "struct<" + ",".join(f"{k}:decimal(3,1)" for k in RATING_INPUTS) + ">"

    def part(df: DataFrame, **given: Column) -> DataFrame:
        types = {
            "profile_id": "string", "ord": "long", "is_profile": "boolean", "country_code": "string", "project_type": "string",
            "updated_at": "timestamp", "row_id": "string", "cell": cell_type, "rate": rate_type,
        }
        return df.select(*by, *[given.get(c, F.lit(None)).cast(t).alias(c) for c, t in types.items()])

    u = part(profiles, profile_id=F.col("id"), ord=F.col("ord"), is_profile=F.lit(True))
    row = {c: F.col(c) for c in ("profile_id", "country_code", "updated_at")} | {"row_id": F.col("id")}
    if country_data is not None:
        cells = country_data.where(F.col("country_code").isin(codes))
        u = u.unionByName(part(cells, **row, cell=F.struct(*cell_columns)))
    if feasibility is not None:
        ratings = feasibility.where(F.col("country_code").isin(codes) & F.col("project_type").isin(*PROJECT_TYPES))
        rate = F.struct(*[in_range_or_null(k, 1, 7).alias(k) for k in RATING_INPUTS])
        u = u.unionByName(part(ratings, **row, project_type=F.col("project_type"), rate=rate))

    order = F.struct("updated_at", "row_id")
    null = lambda t: F.lit(None).cast(t)
    aggs = [F.max("ord").alias("ord"), F.max("is_profile").alias("_is_profile")]
    for i, code in enumerate(codes):
        here = F.col("country_code") == code
        if country_data is not None:
            aggs.append(F.max_by("cell", F.when(here & F.col("cell").isNotNull(), order)).alias(f"cell_{i}"))
        for t in PROJECT_TYPES if feasibility is not None else ():
            aggs.append(F.max_by("rate", F.when(here & (F.col("project_type") == t), order)).alias(f"rate_{i}_{t}"))
    facts = u.groupBy(*by, "profile_id").agg(*aggs).where(F.col("_is_profile")).drop("_is_profile")
    if country_data is None:
        facts = facts.select("*", *[null(cell_type).alias(f"cell_{i}") for i in range(len(codes))])
    if feasibility is None:
        facts = facts.select("*", *[null(rate_type).alias(f"rate_{i}_{t}") for i in range(len(codes)) for t in PROJECT_TYPES])
    return facts
