"""Profile identity and the external segment catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.functions.expressions import impl_revenue, sub_revenue


def _nonempty(c):
    return F.when(F.col(c) != "", F.col(c))


def _catalog_key():
    """The key to look up in the catalog; profiles without one get a key of their own.

    Null and empty keys match nothing, and as one value they would all go to one task.
    """
    return F.when(F.col("kp_segment_id") != "", F.col("kp_segment_id")).otherwise(F.concat(F.lit("\0"), "id")).alias("_key")


def resolve_identity(profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Display name, catalog status and membership of every profile.

    Name: first non-empty of catalog name, own name, id. Status: ``non_kp``
    without a catalog key, else the catalog status, else ``unknown``.
    """
    cat = catalog.select(
        F.col("segment_id"), F.col("display_name").alias("_cat_name"), F.col("status").alias("_cat_status")
    )
    j = profiles.select("id", "display_name", "kp_segment_id", _catalog_key()).join(cat, F.col("_key") == F.col("segment_id"), "left")
    has_key = F.col("kp_segment_id").isNotNull() & (F.col("kp_segment_id") != "")
    return j.select(
        F.col("id"),
        F.coalesce(_nonempty("_cat_name"), _nonempty("display_name"), F.col("id")).alias("display_name"),
        F.when(~has_key | F.col("kp_segment_id").isNull(), F.lit("non_kp"))
        .otherwise(F.coalesce(F.col("_cat_status"), F.lit("unknown")))
        .alias("status"),
        (F.coalesce(has_key, F.lit(False)) & F.col("_cat_status").isNotNull()).alias("in_catalog"),
    )


def catalog_status_counts(identity: DataFrame) -> DataFrame:
    return identity.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def enrich_from_catalog(profiles: DataFrame, catalog: DataFrame, synced_at) -> DataFrame:
    """Cached catalog fields per profile: overwritten on a match (even with nulls), empty otherwise."""
    cat = catalog.select(
        F.col("segment_id"),
        F.col("display_name").alias("catalog_name"),
        "blurb",
        "status",
        "products_developed",
        F.lit(True).alias("_matched"),
    )
    j = profiles.select("id", _catalog_key()).join(cat, F.col("_key") == F.col("segment_id"), "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    empty = F.array().cast("array<string>")
    return j.select(
        "id",
        F.when(matched, F.col("catalog_name")).alias("catalog_name"),
        F.when(matched, F.col("blurb")).alias("blurb"),
        F.when(matched, F.col("status")).alias("status"),
        F.when(matched, F.coalesce(F.col("products_developed"), empty)).otherwise(empty).alias("products_developed"),
        F.when(matched, F.lit("catalog")).alias("source"),
        F.when(matched, F.lit(synced_at).cast("timestamp")).alias("synced_at"),
    )


def profile_detail(cells: DataFrame, profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drill-down per profile and country: attributes, economics, computed and final revenue, catalog fields."""
    ident = resolve_identity(profiles, catalog)
    enr = catalog.select(F.col("segment_id"), F.col("blurb"), F.col("reference_customer"), F.col("products_developed"))
    impl = impl_revenue()
    sub = sub_revenue(3)
    c = cells.select(
        "profile_id",
        "country_code",
        "sites_low",
        "sites_nominal",
        "sites_high",
        "sites_rationale",
        "impl_addressable_pct",
        "impl_avg_ticket_usd",
        "sub_addressable_pct",
        "sub_arpu_monthly_usd",
        (F.col("sub_arpu_monthly_usd") * 12).alias("sub_arpu_annual_usd"),
        "typical_site_sqft_nominal",
        "market_concentration_value",
        "bms_penetration_value",
        "brands_range_low",
        "brands_range_high",
        impl.cast("double").alias("impl_usd"),
        sub.cast("double").alias("sub_usd"),
        F.coalesce(F.col("impl_adjusted_impact_usd").cast("double"), impl.cast("double")).alias("impl_final"),
        F.coalesce(F.col("sub_adjusted_impact_usd").cast("double"), sub.cast("double")).alias("sub_final"),
    )
    p = profiles.select(
        F.col("id").alias("profile_id"),
        _catalog_key(),
        "kp_segment_id",
        "preliminary",
        F.array_join("pain_points", "; ").alias("pain_points"),
    )
    i = ident.select(F.col("id").alias("profile_id"), "display_name", "status", "in_catalog")
    return (
        c.join(p, "profile_id")
        .join(i, "profile_id")
        .join(enr, F.col("_key") == F.col("segment_id"), "left")
        .drop("segment_id", "_key")
    )
