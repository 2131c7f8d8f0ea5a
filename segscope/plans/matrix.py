"""Reports built on the scoring engine: matrix, normalizations, thresholds, sweeps.

Each function takes a ``Model`` (and parameters) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.functions.expressions import MODES, RATING_INPUTS, money_label, rating_label
from segscope.operators.scenarios import DEFAULT, Scenario
from segscope.operators.ranking import bucketed_positions
from segscope.operators.scoring import MATRIX_COLUMNS, has_data, impact_score, score_views, scored_rows, view_literals
from segscope.operators.sweep import sweep
from segscope.plans.model import Model


def _views(model: Model, scenarios=None, modes=None) -> DataFrame:
    return score_views(
        model.profiles, None, None, model.codes, scenarios or [DEFAULT], modes, facts=model.facts, strategy=model.rank_strategy
    )


def _rows(model: Model, scenarios=None, modes=None, facts: DataFrame | None = None) -> DataFrame:
    """Scored rows without the ranking window (impact, means, feasibility)."""
    return scored_rows(model.facts if facts is None else facts, model.codes, view_literals(scenarios or [DEFAULT], modes))


def priority_matrix(model: Model, scenario: Scenario = DEFAULT) -> DataFrame:
    """Every profile scored and classified in every scope under one scenario."""
    return _views(model, [scenario]).select(*MATRIX_COLUMNS)


def impact_by_scope(model: Model) -> DataFrame:
    """Impact per mode, scope and profile, summed and maxed over countries (3-year horizon)."""
    return _rows(model, [DEFAULT], list(MODES), model.market_facts).select(
        "mode",
        "scope",
        "profile_id",
        F.col("impact_sum_dec").cast("double").alias("impact_sum"),
        F.col("impact_max_dec").cast("double").alias("impact_max"),
    )


def normalized_impact(model: Model, method: str) -> DataFrame:
    """Impact score on 1..10 per scope with the given normalization (quantile, linear, log)."""
    columns = ["scope", "profile_id", "impact_usd", "impact_score"]
    r = _rows(model, [DEFAULT.with_values(normalization=method)], facts=model.market_facts)
    if method == "quantile":
        r = bucketed_positions(r, ["scope"], [F.col("impact_dec").asc(), F.col("ord").asc()])
        return r.select(*columns[:3], impact_score(F.col("_pos"), F.col("_n"), F.lit(0.0)).alias("impact_score"))
    maxima = r.groupBy("scope").agg(F.max("impact_usd").alias("_max"))
    return r.join(maxima, "scope").select(*columns[:3], impact_score(F.lit(0), F.lit(1), F.col("_max")).alias("impact_score"))


def rank_profiles(model: Model) -> DataFrame:
    """Rank by summed mode-full impact per scope, descending; ties keep manifest order."""
    r = _rows(model, facts=model.market_facts).select("scope", "profile_id", "ord", "impact_usd", "impact_dec")
    order = [F.col("impact_dec").desc(), F.col("ord").asc()]
    if model.rank_strategy == "buckets":
        ranked = bucketed_positions(r, ["scope"], order)
        return ranked.select("scope", "profile_id", "impact_usd", (F.col("_pos") + 1).cast("int").alias("rank"))
    w = Window.partitionBy("scope").orderBy(*order)
    return r.select("scope", "profile_id", "impact_usd", F.row_number().over(w).cast("int").alias("rank"))


def feasibility_score(model: Model, scenario: Scenario = DEFAULT) -> DataFrame:
    """Feasibility per scope and profile (mode full) where the profile has ratings there."""
    # cells matter only to the share that orients the BMS rating
    facts = None if scenario.w_bms else model.rating_facts
    return _rows(model, [scenario], ["full"], facts).where(F.col("n_ratings") > 0).select("scope", "profile_id", "feasibility")


def mean_ratings(model: Model) -> DataFrame:
    """Unrounded mean of each input per view (mode, scope) and profile with rows in it."""
    return _rows(model, [DEFAULT], list(MODES), model.rating_facts).where(F.col("n_ratings") > 0).select(
        "mode", "scope", "profile_id", *RATING_INPUTS
    )


def orient_ratings(model: Model, scenario: Scenario = DEFAULT, modes=MODES) -> DataFrame:
    """Mean ratings after orientation: hw_gap flipped when inverted, BMS by the mode's sign."""
    from segscope.operators.scoring import oriented_inputs

    r = _rows(model, [scenario], list(modes)).where(F.col("n_ratings") > 0)
    o = oriented_inputs()
    return r.select(
        "mode",
        "scope",
        "profile_id",
        "impl_share",
        "sub_share",
        *[o[k].alias(k) for k in RATING_INPUTS],
    )


def revenue_mix(model: Model) -> DataFrame:
    """Share of one-off and recurring revenue per profile, all countries, 3 years."""
    return _rows(model, facts=model.market_facts).where(F.col("scope") == "all").select("profile_id", "impl_share", "sub_share")


def mode_comparison(model: Model) -> DataFrame:
    """All-country impact and feasibility of each profile under each mode."""
    return _rows(model, [DEFAULT], list(MODES)).where(F.col("scope") == "all").select(
        "profile_id", "mode", "impact_usd", "feasibility"
    )


def scope_totals(model: Model) -> DataFrame:
    """Total mode-full revenue per scope over all profiles."""
    return (
        _rows(model, facts=model.market_facts)
        .groupBy("scope")
        .agg(F.sum("impact_dec").cast("double").alias("total_usd"))
    )


def coverage(matrix: DataFrame) -> DataFrame:
    """Profiles placed (scorable) and pending per scope."""
    return matrix.groupBy("scope").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("has_data")).alias("scored")
    ).withColumn("pending", F.col("total") - F.col("scored"))


def flag_scorable(model: Model) -> DataFrame:
    c = coverage_counts(model)
    return c.select(
        "scope", F.col("total").alias("n_profiles"), F.col("scored").alias("n_scorable"), F.col("pending").alias("n_pending")
    )


def coverage_counts(model: Model) -> DataFrame:
    """Profiles placed and pending per scope; placing needs no ranks."""
    return coverage(_rows(model).select("scope", has_data().alias("has_data")))


def classify_quadrants(model: Model) -> DataFrame:
    """Profiles per scope and quadrant label among scorable rows."""
    m = priority_matrix(model)
    return m.where(F.col("has_data")).groupBy("scope", "quadrant").agg(F.count(F.lit(1)).alias("n"))


def quadrant_thresholds(model: Model, scenario: Scenario = DEFAULT) -> DataFrame:
    """The impact and feasibility thresholds of each scope (exact medians by default)."""
    m = _views(model, [scenario])
    return m.groupBy("scope").agg(F.first("threshold_x").alias("x"), F.first("threshold_y").alias("y"))


def _bounds(lo_v, hi_v, pad: float):
    lo = F.greatest(F.lit(1.0), F.floor((lo_v - F.lit(pad)) * 2) / 2)
    hi = F.least(F.lit(10.0), F.ceil((hi_v + F.lit(pad)) * 2) / 2)
    narrow = (hi - lo) < 1
    lo2 = F.when(narrow, F.greatest(F.lit(1.0), lo - 0.5)).otherwise(lo)
    hi2 = F.when(narrow, F.least(F.lit(10.0), hi + 0.5)).otherwise(hi)
    return lo2.cast("double"), hi2.cast("double")


def axis_bounds_of(matrix: DataFrame, scenario: Scenario = DEFAULT) -> DataFrame:
    """Fitted axis bounds per scope around scorable rows; [1, 10] when none or manual."""
    pad = scenario.axis_padding if scenario.axis_padding is not None else 0.5
    g = matrix.groupBy("scope").agg(
        F.min(F.when(F.col("has_data"), F.col("impact_score"))).alias("_xmin"),
        F.max(F.when(F.col("has_data"), F.col("impact_score"))).alias("_xmax"),
        F.min(F.when(F.col("has_data"), F.col("feasibility"))).alias("_ymin"),
        F.max(F.when(F.col("has_data"), F.col("feasibility"))).alias("_ymax"),
    )
    x_lo, x_hi = _bounds(F.col("_xmin"), F.col("_xmax"), pad)
    y_lo, y_hi = _bounds(F.col("_ymin"), F.col("_ymax"), pad)
    auto = (F.lit(scenario.axis_mode == "auto")) & F.col("_xmin").isNotNull()
    return g.select(
        "scope",
        F.when(auto, x_lo).otherwise(F.lit(1.0)).alias("x_lo"),
        F.when(auto, x_hi).otherwise(F.lit(10.0)).alias("x_hi"),
        F.when(auto, y_lo).otherwise(F.lit(1.0)).alias("y_lo"),
        F.when(auto, y_hi).otherwise(F.lit(10.0)).alias("y_hi"),
    )


def axis_bounds(model: Model) -> DataFrame:
    return axis_bounds_of(priority_matrix(model))


def matrix_points(model: Model) -> DataFrame:
    """Unit-square position of every scorable profile inside its scope's fitted bounds.

    Bounds are one row per scope, so they are broadcast.
    """
    m = priority_matrix(model)
    b = axis_bounds_of(m)
    j = m.where(F.col("has_data")).join(F.broadcast(b), "scope")
    inside = F.col("impact_score").between(F.col("x_lo"), F.col("x_hi")) & F.col("feasibility").between(
        F.col("y_lo"), F.col("y_hi")
    )
    return j.where(inside).select(
        "scope",
        "profile_id",
        "quadrant",
        ((F.col("impact_score") - F.col("x_lo")) / (F.col("x_hi") - F.col("x_lo"))).alias("x"),
        ((F.col("feasibility") - F.col("y_lo")) / (F.col("y_hi") - F.col("y_lo"))).alias("y"),
    )


def scenario_sweep(model: Model, scenarios: DataFrame) -> DataFrame:
    """The priority matrix under every scenario (see ``resolve_scenarios``) and every mode."""
    m = sweep(model.facts, model.codes, scenarios)
    return m.select("scenario_id", "mode", *MATRIX_COLUMNS, "quadrant_key")


def scenario_quadrant_moves(model: Model, scenarios: DataFrame) -> DataFrame:
    """Per scenario (in its own mode), profiles whose quadrant differs from the default scenario.

    Quadrants compare by position (high/low impact × feasibility), so a
    scenario that only renames labels moves nothing.
    """
    base = _views(model, [DEFAULT]).select(
        "scope", "profile_id", F.col("quadrant_key").alias("default_key"), F.col("quadrant").alias("default_quadrant")
    )
    other = sweep(model.facts, model.codes, scenarios, every_mode=False).select("scenario_id", "mode", "scope", "profile_id", "quadrant_key", "quadrant")
    j = other.join(base, ["scope", "profile_id"])
    return j.where(~F.col("quadrant_key").eqNullSafe(F.col("default_key"))).select(
        "scenario_id", "mode", "scope", "profile_id", "default_quadrant", F.col("quadrant").alias("scenario_quadrant")
    )


def publish_labels(model: Model) -> DataFrame:
    """Scope-all matrix with display labels for money, scores and quadrant."""
    m = priority_matrix(model).where(F.col("scope") == "all")
    return m.select(
        "profile_id",
        money_label("impact_usd").alias("impact_label"),
        rating_label("impact_score").alias("score_label"),
        rating_label("feasibility").alias("feasibility_label"),
        F.coalesce(F.col("quadrant"), F.lit("—")).alias("quadrant_label"),
    )
