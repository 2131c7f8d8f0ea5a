"""Roll-ups per scope and profile: economics, attributes, rating summaries, pivots.

Scopes are produced by exploding each row into its own country and ``all``
before one ``groupBy``, which Spark aggregates partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.functions.expressions import DEFAULT_HORIZON, RATING_INPUTS, round_half_up
from segscope.operators.sizing import with_revenue

ALL = "all"


def with_scopes(df: DataFrame, country_col: str = "country_code") -> DataFrame:
    """Each row once for its country scope and once for ``all``."""
    return df.select("*", F.explode(F.array(F.col(country_col), F.lit(ALL))).alias("scope"))


def _mean_to_tenths(total, n):
    """``total / n`` rounded half up to one decimal.

    Counting in tenths keeps a mean like 2.45 exact; as a double it lies below the half.
    """
    return round_half_up((F.col(total) * 10).cast("double") / F.col(n).cast("double")) / 10


def weighted_economics(cells: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Per scope and profile with a cell: sites, revenue and site-weighted unit economics.

    Cells with null or zero sites are skipped in every sum; weighted means
    treat a null value as 0 and are rounded half up; null when Σ sites is 0.
    """
    r = with_scopes(with_revenue(cells, horizon))
    counted = F.col("sites_nominal").isNotNull() & (F.col("sites_nominal") != 0)
    sites = F.col("sites_nominal").cast("decimal(10,0)")

    def wsum(c, factor=1):
        v = F.coalesce(F.col(c), F.lit(0)) * F.lit(factor)
        return F.sum(F.when(counted, v * sites))

    g = r.groupBy("scope", "profile_id").agg(
        F.sum(F.when(counted, F.col("sites_nominal").cast("long"))).alias("_sites"),
        F.sum(F.when(counted, F.col("impl_dec"))).alias("_impl"),
        F.sum(F.when(counted, F.col("sub_dec"))).alias("_sub"),
        wsum("impl_addressable_pct").alias("_w_ipct"),
        wsum("impl_avg_ticket_usd").alias("_w_ticket"),
        wsum("sub_addressable_pct").alias("_w_spct"),
        wsum("sub_arpu_monthly_usd", 12).alias("_w_arpu"),
    )
    s = F.coalesce(F.col("_sites"), F.lit(0))

    def wmean(c):
        return F.when(s != 0, round_half_up(F.col(c).cast("double") / s.cast("double")).cast("bigint"))

    return g.select(
        "scope",
        "profile_id",
        s.cast("bigint").alias("sites"),
        F.coalesce(F.col("_impl").cast("double"), F.lit(0.0)).alias("impl_usd"),
        F.coalesce(F.col("_sub").cast("double"), F.lit(0.0)).alias("sub_usd"),
        wmean("_w_ipct").alias("impl_pct"),
        wmean("_w_ticket").alias("ticket"),
        wmean("_w_spct").alias("sub_pct"),
        wmean("_w_arpu").alias("annual_arpu"),
    )


def rollup_attributes(cells: DataFrame) -> DataFrame:
    """One row per profile with cells: brand range, site-weighted BMS and floor area, concentration."""
    sites_ok = F.col("sites_nominal").isNotNull() & (F.col("sites_nominal") > 0)
    sites = F.col("sites_nominal").cast("decimal(10,0)")
    bms_ok = sites_ok & F.col("bms_penetration_value").isNotNull()
    sq_ok = sites_ok & F.col("typical_site_sqft_nominal").isNotNull()
    conc = F.when(F.col("market_concentration_value") != "", F.col("market_concentration_value"))
    g = cells.groupBy("profile_id").agg(
        F.min("brands_range_low").alias("brands_low"),
        F.max("brands_range_high").alias("brands_high"),
        F.sum(F.when(bms_ok, F.col("bms_penetration_value") * sites)).alias("_bms_w"),
        F.sum(F.when(bms_ok, sites)).alias("_bms_s"),
        F.sum(F.when(sq_ok, F.col("typical_site_sqft_nominal").cast("decimal(10,0)") * sites)).alias("_sq_w"),
        F.sum(F.when(sq_ok, sites)).alias("_sq_s"),
        F.min(conc).alias("_c_min"),
        F.max(conc).alias("_c_max"),
    )
    return g.select(
        "profile_id",
        F.col("brands_low").cast("int").alias("brands_low"),
        F.col("brands_high").cast("int").alias("brands_high"),
        F.when(F.col("_bms_s") > 0, _mean_to_tenths("_bms_w", "_bms_s")).alias("bms"),
        F.when(F.col("_sq_s") > 0, round_half_up(F.col("_sq_w").cast("double") / F.col("_sq_s").cast("double")).cast("bigint")).alias("sqft"),
        F.when(F.col("_c_min").isNull(), F.lit(None))
        .when(F.col("_c_min") == F.col("_c_max"), F.col("_c_min"))
        .otherwise(F.lit("varies"))
        .alias("concentration"),
    )


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Per scope and profile: mean of each input over both project types, one decimal, half up."""
    r = with_scopes(ratings)
    aggs = []
    for k in RATING_INPUTS:
        aggs += [F.sum(k).alias(f"_s_{k}"), F.count(k).alias(f"_n_{k}")]
    g = r.groupBy("scope", "profile_id").agg(*aggs)
    return g.select(
        "scope",
        "profile_id",
        *[
            F.when(F.col(f"_n_{k}") > 0, _mean_to_tenths(f"_s_{k}", f"_n_{k}")).alias(k)
            for k in RATING_INPUTS
        ],
    )


def site_footprint(cells: DataFrame, profiles: DataFrame, uniform: bool = False) -> DataFrame:
    """Total sites per profile over all countries and its marker size.

    size = 4 + 14 × sqrt(sites / max(M, 1)), M the largest profile total; a
    negative ratio counts as 0. The global maximum is a one-row aggregate
    broadcast to every task.
    """
    per = cells.groupBy("profile_id").agg(F.sum(F.coalesce(F.col("sites_nominal").cast("long"), F.lit(0))).alias("sites"))
    p = profiles.select(F.col("id").alias("profile_id")).join(per, "profile_id", "left").select(
        "profile_id", F.coalesce(F.col("sites"), F.lit(0)).cast("bigint").alias("sites")
    )
    if uniform:
        return p.withColumn("size", F.lit(7.0))
    m = p.agg(F.max("sites").alias("_m"))
    ratio = F.greatest(F.col("sites") / F.greatest(F.col("_m"), F.lit(1)), F.lit(0.0))
    return p.crossJoin(F.broadcast(m)).select("profile_id", "sites", (F.lit(4.0) + F.lit(14.0) * F.sqrt(ratio)).alias("size"))


ACTIVE_INPUTS = ("need_perception", "hw_gap")


def ratings_pivot(ratings: DataFrame, codes: list[str]) -> DataFrame:
    """Cross-tab of the active inputs: one row per (profile, input, project type), a column per country."""
    long = ratings.select(
        "profile_id",
        "country_code",
        "project_type",
        F.explode(F.array(*[F.struct(F.lit(k).alias("input_name"), F.col(k).alias("value")) for k in ACTIVE_INPUTS])).alias("x"),
    ).select("profile_id", "x.input_name", "project_type", "country_code", "x.value")
    return (
        long.groupBy("profile_id", "input_name", "project_type")
        .pivot("country_code", codes)
        .agg(F.first("value", ignorenulls=True))
    )


def rating_grid_counts(feasibility: DataFrame) -> DataFrame:
    """Rows per (country_code, project_type) exactly as stored."""
    return feasibility.groupBy("country_code", "project_type").agg(F.count(F.lit(1)).alias("n"))
