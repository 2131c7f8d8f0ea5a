"""The matrix under many scenarios at once, ranked once for each distinct impact.

A scenario's impact depends on its mode, horizon and country aggregation only.
Profiles are scored and ranked for each distinct choice of these; the scenarios
are then joined as a table, and weights, normalization, thresholds and labels
are applied row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.functions.expressions import MODES, RATING_INPUTS
from segscope.operators.ranking import bucketed_positions
from segscope.operators.scenarios import WEIGHT_COLUMNS
from segscope.operators.scoring import RANK_FIELDS, classified, feasibility_expr, has_data, impact_score, scored_rows
from segscope.session import materialize

IMPACT = ["mode", "months", "agg_max"]


def scenario_views(scenarios: DataFrame, every_mode: bool) -> DataFrame:
    """One row per scenario (see ``resolve_scenarios``) and mode: all modes, or the scenario's own."""
    s = scenarios.withColumn("mode", F.explode(F.array(*map(F.lit, MODES)))) if every_mode else scenarios
    sign = F.lit(None).cast("string")
    for m in MODES:
        sign = F.when(F.col("mode") == m, F.col(f"bms_{m}")).otherwise(sign)
    view = F.struct(
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in WEIGHT_COLUMNS],
        F.coalesce("invert_hw_gap", F.lit(False)).alias("invert_hw_gap"), sign.alias("bms_sign"), *RANK_FIELDS,
    )
    # the horizon plays no part in one-off revenue
    months = F.when(F.col("mode").eqNullSafe("implementation_only"), 0).otherwise(12 * F.coalesce("horizon_years", F.lit(0)))
    return s.select("scenario_id", F.coalesce("mode", F.lit("")).alias("mode"), F.col("mode").alias("named"), months.alias("months"), F.coalesce(F.col("aggregation") == "max", F.lit(False)).alias("agg_max"), view.alias("v"))


def sweep(facts: DataFrame, codes: list[str], scenarios: DataFrame, every_mode: bool = True) -> DataFrame:
    """Every profile scored and classified in every scope of every scenario, with ``facts`` from ``profile_facts``."""
    views = materialize(scenario_views(scenarios, every_mode), "scenarios")
    # what scored_rows reads of a view; the rest follows after ranking
    unused = [F.lit(0.0).alias(c) for c in WEIGHT_COLUMNS] + [F.lit(False).alias("invert_hw_gap"), F.lit("").alias("bms_sign")]
    kinds = views.select(*IMPACT).distinct().select(F.struct(F.lit(0).alias("view_id"), F.lit("").alias("scenario_id"), *IMPACT, *unused).alias("v"))
    facts = facts.withColumn("_views", kinds.agg(F.collect_list("v")).scalar())
    rows = scored_rows(facts, codes, F.col("_views"), ("_views",)).withColumns({"months": F.col("v.months"), "agg_max": F.col("v.agg_max")})
    rows = rows.select(*IMPACT, "scope", "profile_id", "ord", "impact_dec", "impl_share", "sub_share", *RATING_INPUTS)
    usd = F.col("impact_dec").cast("double")
    ranked = bucketed_positions(rows, [*IMPACT, "scope"], [F.col("impact_dec").asc(), F.col("ord").asc()], largest=usd)
    r = ranked.withColumn("impact_usd", usd).join(views, IMPACT)
    r = r.withColumn("impact_score", impact_score(F.col("_pos"), F.col("_n"), F.col("_max"))).withColumn("feasibility", feasibility_expr())
    r = r.withColumn("has_data", has_data()).withColumn("mode", F.col("named"))
    return classified(r.select("scenario_id", "mode", "scope", "profile_id", "impact_usd", "impact_score", "feasibility", "has_data", "v"), ["scenario_id", "mode", "scope"])
