"""Impact × feasibility scoring of every profile in every view.

A *view* is one (scenario, mode, scope); scope is a country code or ``all``.
Every max, rank and median is taken within a view.

Plan shape (one shuffle for facts, one for ranking):

1. ``profile_facts`` groups profiles, cells and ratings by profile id once.
2. Each profile row is exploded over the views (a literal array built from the
   size-checked scenario list and country codes) and scored with plain column
   expressions: mode revenue, sum or max over countries, rating means,
   orientation and the weighted feasibility.
3. One window partitioned by view ranks impact (quantile score), finds the
   view's maximum (linear and log scores) and the positions of scorable rows,
   from which the exact medians are read without collecting a view's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segscope.functions.expressions import (
    MODES,
    PROJECT_TYPES,
    RATING_INPUTS,
    clamp,
    impl_revenue,
    sub_revenue_monthly,
    unit_to_score,
)
from segscope.operators.model import profile_facts
from segscope.operators.ranking import bucketed_positions, exact_medians
from segscope.operators.scenarios import DEFAULT, Scenario

ALL = "all"
_WEIGHT_FOR = {
    "need_perception": "w_need",
    "hw_gap": "w_hw_gap",
    "similar_clients_exist": "w_similar",
    "bms_penetration_effect": "w_bms",
    "sustainment_upside": "w_sustainment",
}


def view_literals(scenarios: list[Scenario], modes: list[str] | None) -> Column:
    """Array of view parameter structs; ``modes=None`` uses each scenario's own mode."""
    views = []
    vid = 0
    for s in scenarios:
        for m in (modes if modes is not None else [s.mode]):
            weights = {c: s.values.get(c) for c in _WEIGHT_FOR.values()}
            views.append(
                F.struct(
                    F.lit(vid).alias("view_id"),
                    F.lit(s.scenario_id).cast("string").alias("scenario_id"),
                    F.lit(m).cast("string").alias("mode"),
                    F.lit(12 * int(s.horizon_years if s.horizon_years is not None else 0)).alias("months"),
                    F.lit(s.aggregation == "max").alias("agg_max"),
                    F.lit(s.normalization).cast("string").alias("normalization"),
                    *[F.lit(float(w) if w is not None else 0.0).alias(c) for c, w in weights.items()],
                    F.lit(bool(s.invert_hw_gap)).alias("invert_hw_gap"),
                    F.lit(s.bms_sign(m)).cast("string").alias("bms_sign"),
                    F.lit(s.thresholds_mode).cast("string").alias("thresholds_mode"),
                    F.lit(s.threshold_impact).cast("double").alias("threshold_impact"),
                    F.lit(s.threshold_feasibility).cast("double").alias("threshold_feasibility"),
                    F.lit(s.label_hh).cast("string").alias("label_hh"),
                    F.lit(s.label_hl).cast("string").alias("label_hl"),
                    F.lit(s.label_lh).cast("string").alias("label_lh"),
                    F.lit(s.label_ll).cast("string").alias("label_ll"),
                )
            )
            vid += 1
    return F.array(*views)


def _scope_literals(codes: list[str]) -> Column:
    return F.array(
        *[F.struct(F.lit(c).alias("scope"), F.lit(i).alias("scope_idx")) for i, c in enumerate(codes)],
        F.struct(F.lit(ALL).alias("scope"), F.lit(-1).alias("scope_idx")),
    )


def _dsum(terms: list[Column]) -> Column:
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def scored_rows(facts: DataFrame, codes: list[str], views: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (view, scope, profile): impact (exact), rating means and feasibility.

    ``facts`` is ``profile_facts``. No window yet; rows are independent. Each
    profile row first gets one struct per scope holding that scope's revenue
    and, per rating input and project type, the sum and count of its ratings
    (for ``all``, summed over countries). Exploding those structs and the views
    leaves only a few additions per output row: the mode picks project types
    and revenue kinds, and the feasibility is a weighted mean of five means.
    ``by`` names columns of ``facts`` to keep (see ``profile_facts``).
    """
    n_codes = len(codes)
    zero_r = F.lit(0).cast("decimal(3,1)")

    impl = [impl_revenue(f"cell_{i}.sites_nominal", f"cell_{i}.impl_addressable_pct", f"cell_{i}.impl_avg_ticket_usd") for i in range(n_codes)]
    subm = [sub_revenue_monthly(f"cell_{i}.sites_nominal", f"cell_{i}.sub_addressable_pct", f"cell_{i}.sub_arpu_monthly_usd") for i in range(n_codes)]
    slot_cols = []
    for i in range(n_codes):
        for t in PROJECT_TYPES:
            slot_cols.append(F.col(f"rate_{i}_{t}").isNotNull().cast("int").alias(f"_has_{i}_{t}"))
            for k in RATING_INPUTS:
                v = F.col(f"rate_{i}_{t}.{k}")
                slot_cols.append(F.coalesce(v, zero_r).alias(f"_s_{i}_{t}_{k}"))
                slot_cols.append(v.isNotNull().cast("int").alias(f"_c_{i}_{t}_{k}"))
    pre = facts.select(
        *by,
        "profile_id",
        "ord",
        *[impl[i].alias(f"_impl_{i}") for i in range(n_codes)],
        *[subm[i].alias(f"_subm_{i}") for i in range(n_codes)],
        *slot_cols,
    )

    def scope_struct(name: str, idx: int, countries: list[int]) -> Column:
        fields = [
            F.lit(name).alias("scope"),
            F.lit(idx).alias("scope_idx"),
            _dsum([F.col(f"_impl_{i}") for i in countries]).alias("impl"),
            _dsum([F.col(f"_subm_{i}") for i in countries]).alias("subm"),
        ]
        for t in PROJECT_TYPES:
            fields.append(_dsum([F.col(f"_has_{i}_{t}") for i in countries]).alias(f"n_{t}"))
            for k in RATING_INPUTS:
                fields.append(_dsum([F.col(f"_s_{i}_{t}_{k}") for i in countries]).cast("decimal(12,1)").alias(f"s_{k}_{t}"))
                fields.append(_dsum([F.col(f"_c_{i}_{t}_{k}") for i in countries]).alias(f"c_{k}_{t}"))
        return F.struct(*fields)

    scopes = F.array(
        *[scope_struct(c, i, [i]) for i, c in enumerate(codes)],
        scope_struct(ALL, -1, list(range(n_codes))),
    )
    mix_impl = _dsum([F.col(f"_impl_{i}") for i in range(n_codes)])
    mix_total = mix_impl + _dsum([F.col(f"_subm_{i}") for i in range(n_codes)]) * F.lit(36).cast("decimal(10,0)")
    pre = pre.select(
        *by,
        "profile_id",
        "ord",
        *[F.col(f"_impl_{i}") for i in range(n_codes)],
        *[F.col(f"_subm_{i}") for i in range(n_codes)],
        F.when(mix_total == 0, F.lit(0.5)).otherwise(mix_impl.cast("double") / mix_total.cast("double")).alias("impl_share"),
        scopes.alias("_scopes"),
    ).withColumn("sub_share", F.lit(1.0) - F.col("impl_share"))

    # Scopes first (few, wide), then views (many, narrow): each explode copies as little as possible.
    x = pre.select("*", F.explode("_scopes").alias("s")).drop("_scopes")
    x = x.select("*", F.explode(views).alias("v"))
    mode = F.col("v.mode")
    months = F.col("v.months").cast("decimal(10,0)")
    use_impl = mode != "subscription_only"
    use_sub = mode != "implementation_only"

    def by_view_mode(impl_c: Column, subm_c: Column) -> Column:
        return (
            F.when(mode == "implementation_only", impl_c)
            .when(mode == "subscription_only", subm_c * months)
            .otherwise(impl_c + subm_c * months)
        )

    usd_sum = by_view_mode(F.col("s.impl"), F.col("s.subm"))
    per_country = [by_view_mode(F.col(f"_impl_{i}"), F.col(f"_subm_{i}")) for i in range(n_codes)]
    usd_max_all = F.greatest(*per_country, F.lit(0).cast("decimal(38,6)"))
    is_all = F.col("s.scope_idx") == -1
    usd_max = F.when(is_all, usd_max_all).otherwise(usd_sum)

    def typed(field: str) -> Column:
        return F.when(use_impl, F.col(f"s.{field}_implementation")).otherwise(0) + F.when(
            use_sub, F.col(f"s.{field}_subscription")
        ).otherwise(0)

    cols = [
        *by,
        F.col("v.view_id").alias("view_id"),
        F.col("v.scenario_id").alias("scenario_id"),
        mode.alias("mode"),
        F.col("s.scope").alias("scope"),
        F.col("s.scope_idx").alias("scope_idx"),
        "profile_id",
        "ord",
        "impl_share",
        "sub_share",
        "v",
        usd_sum.alias("impact_sum_dec"),
        usd_max.alias("impact_max_dec"),
        (F.when(use_impl, F.col("s.n_implementation")).otherwise(0) + F.when(use_sub, F.col("s.n_subscription")).otherwise(0)).alias(
            "n_ratings"
        ),
    ]
    for k in RATING_INPUTS:
        cnt = typed(f"c_{k}")
        cols.append(F.when(cnt > 0, typed(f"s_{k}").cast("double") / cnt).alias(k))
    y = x.select(*cols)
    y = y.withColumn(
        "impact_dec", F.when(F.col("v.agg_max"), F.col("impact_max_dec")).otherwise(F.col("impact_sum_dec"))
    )
    return y.withColumn("impact_usd", F.col("impact_dec").cast("double")).withColumn("feasibility", feasibility_expr())


def oriented_inputs() -> dict[str, Column]:
    """Rating means after orientation: hw_gap flipped when inverted, BMS by the mode's sign."""
    hw = F.col("hw_gap")
    bms = F.col("bms_penetration_effect")
    sign = F.col("v.bms_sign")
    return {
        "need_perception": F.col("need_perception"),
        "hw_gap": F.when(F.col("v.invert_hw_gap"), F.lit(8.0) - hw).otherwise(hw),
        "similar_clients_exist": F.col("similar_clients_exist"),
        "bms_penetration_effect": F.when(sign == "negative", F.lit(8.0) - bms)
        .when(sign == "mixed", F.col("sub_share") * bms + F.col("impl_share") * (F.lit(8.0) - bms))
        .otherwise(bms),
        "sustainment_upside": F.col("sustainment_upside"),
    }


def feasibility_expr() -> Column:
    """Σ wᵢxᵢ / Σ wᵢ over present inputs, clamped to 1..7; null with no usable weight."""
    xs = oriented_inputs()
    total = None
    wsum = None
    for k in RATING_INPUTS:
        w = F.col(f"v.{_WEIGHT_FOR[k]}")
        term = F.when(xs[k].isNotNull(), w * xs[k]).otherwise(F.lit(0.0))
        wt = F.when(xs[k].isNotNull(), w).otherwise(F.lit(0.0))
        total = term if total is None else total + term
        wsum = wt if wsum is None else wsum + wt
    return F.when(wsum != 0, clamp(total / wsum, 1, 7))


def _view_field(name: str) -> Column:
    return F.col(f"v.{name}")


def impact_score(pos: Column, n: Column, max_usd: Column) -> Column:
    """The impact on 1..10 by the view's normalization, from a row's position of ``n`` or the view's maximum."""
    v = F.col("impact_usd")
    big_m = F.greatest(max_usd, F.lit(1.0))
    norm = _view_field("normalization")
    quantile = F.when(n == 1, F.lit(5.5)).otherwise(F.lit(1.0) + F.lit(9.0) * pos / (n - 1))
    linear = unit_to_score(v / big_m)
    log = unit_to_score(F.log10(v + F.lit(1.0)) / F.log10(big_m + F.lit(1.0)))
    return F.when(norm == "quantile", quantile).when(norm == "linear", linear).otherwise(log)


def _is_middle(pos: Column, n: Column) -> Column:
    """Position is one of the (one or two) middle positions of n sorted values."""
    return (pos == F.floor((n - 1) / 2)) | (pos == F.floor(n / 2))


def classified(r: DataFrame, part: list[str]) -> DataFrame:
    """Rows with impact_score, feasibility and has_data, classified by the exact medians of each ``part``."""
    medians = exact_medians(r.where("has_data"), part, ["impact_score", "feasibility"])
    medians = medians.withColumnsRenamed({"impact_score_median": "_x_med", "feasibility_median": "_y_med"})
    return _classify(r.join(medians, part, "left"))


def _classify(r: DataFrame) -> DataFrame:
    """Thresholds (medians or manual values) and the quadrant of every scorable row."""
    use_median = (_view_field("thresholds_mode") == "median") & F.col("_x_med").isNotNull()
    r = r.withColumn("threshold_x", F.when(use_median, F.col("_x_med")).otherwise(_view_field("threshold_impact")))
    r = r.withColumn("threshold_y", F.when(use_median, F.col("_y_med")).otherwise(_view_field("threshold_feasibility")))
    hi_x = F.col("impact_score") >= F.col("threshold_x")
    hi_y = F.col("feasibility") >= F.col("threshold_y")

    def pick(hh, hl, lh, ll):
        return F.when(F.col("has_data"), F.when(hi_x & hi_y, hh).when(hi_x, hl).when(hi_y, lh).otherwise(ll))

    r = r.withColumn("quadrant", pick(_view_field("label_hh"), _view_field("label_hl"), _view_field("label_lh"), _view_field("label_ll")))
    r = r.withColumn(
        "quadrant_key",
        pick(
            F.lit("high_impact_high_feas"), F.lit("high_impact_low_feas"), F.lit("low_impact_high_feas"), F.lit("low_impact_low_feas")
        ),
    )
    return r.drop("_pos", "_n", "_max", "_hd_pos", "_hd_n", "_fpos", "_x_med", "_y_med")


def _ranked_by_window(r: DataFrame, part: list[str]) -> DataFrame:
    """One window per view: each is sorted in a single task."""
    by_impact = Window.partitionBy(*part).orderBy(F.col("impact_dec").asc(), F.col("ord").asc())
    whole = by_impact.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = by_impact.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hd = F.col("has_data").cast("int")
    r = r.select(
        "*",
        (F.row_number().over(by_impact) - 1).alias("_pos"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.max("impact_usd").over(whole).alias("_max"),
        (F.sum(hd).over(running) - 1).alias("_hd_pos"),
        F.sum(hd).over(whole).alias("_hd_n"),
    )
    r = r.withColumn("impact_score", impact_score(F.col("_pos"), F.col("_n"), F.col("_max")))
    by_feas = Window.partitionBy(*part).orderBy(F.col("has_data").desc(), F.col("feasibility").asc())
    unordered = Window.partitionBy(*part)
    r = r.withColumn("_fpos", F.row_number().over(by_feas) - 1)
    mid_x = F.col("has_data") & _is_middle(F.col("_hd_pos"), F.col("_hd_n"))
    mid_y = F.col("has_data") & _is_middle(F.col("_fpos"), F.col("_hd_n"))
    return r.select(
        "*",
        F.avg(F.when(mid_x, F.col("impact_score"))).over(unordered).alias("_x_med"),
        F.avg(F.when(mid_y, F.col("feasibility"))).over(unordered).alias("_y_med"),
    )


def _ranked_by_buckets(r: DataFrame, part: list[str], views: Column) -> DataFrame:
    """Range-bucketed positions: no task ever holds a whole view.

    Only what tells the rows apart and places them is sorted and written; the
    view's parameters and the impact as a double follow afterwards.
    """
    r = r.select(*part, "scenario_id", "mode", "profile_id", "ord", "impact_dec", "feasibility", "has_data")
    usd = F.col("impact_dec").cast("double")
    r = bucketed_positions(r, part, [F.col("impact_dec").asc(), F.col("ord").asc()], largest=usd)
    r = r.withColumns({"impact_usd": usd, "v": _ranking_fields(views[F.col("view_id")])})
    r = r.withColumn("impact_score", impact_score(F.col("_pos"), F.col("_n"), F.col("_max")))
    return classified(r, part)


# View parameters still needed once a row is scored; everything else is dropped before ranking.
RANK_FIELDS = (
    "normalization",
    "thresholds_mode",
    "threshold_impact",
    "threshold_feasibility",
    "label_hh",
    "label_hl",
    "label_lh",
    "label_ll",
)


def _ranking_fields(view: Column) -> Column:
    return F.struct(*[view[f].alias(f) for f in RANK_FIELDS])


def has_data() -> Column:
    """Whether a scored row can be placed on the matrix."""
    return F.col("feasibility").isNotNull() & (F.col("impact_dec") > 0)


def ranked_matrix(scored: DataFrame, views: Column, strategy: str = "buckets", by: tuple[str, ...] = ()) -> DataFrame:
    """Impact score, scorable flag, exact medians and quadrant for every scored row.

    ``strategy`` is ``buckets`` (range buckets with offsets) or ``window`` (one
    sort per view, which gives the same result for views that fit one task).
    ``views`` are the view parameters the rows were scored with.
    """
    r = scored.withColumn("has_data", has_data())
    part = [*by, "view_id", "scope"]
    if strategy == "buckets":
        return _ranked_by_buckets(r, part, views)
    return _classify(_ranked_by_window(r.withColumn("v", _ranking_fields(F.col("v"))), part))


MATRIX_COLUMNS = ("scope", "profile_id", "impact_usd", "impact_score", "feasibility", "has_data", "quadrant")


def score_views(
    profiles: DataFrame,
    country_data: DataFrame,
    feasibility: DataFrame,
    codes: list[str],
    scenarios: list[Scenario] | None = None,
    modes: list[str] | None = None,
    facts: DataFrame | None = None,
    strategy: str = "buckets",
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Full scoring for the given scenarios × modes (each scenario's own mode by default).

    ``strategy`` picks how views are ranked (see ``ranked_matrix``); ``by``
    names the columns that tell versions of the model apart (see ``profile_facts``).
    """
    scenarios = scenarios or [DEFAULT]
    if facts is None:
        facts = profile_facts(profiles, country_data, feasibility, codes, by=by)
    views = view_literals(scenarios, modes)
    return ranked_matrix(scored_rows(facts, codes, views, by), views, strategy, by)


def priority_matrix(
    profiles: DataFrame,
    country_data: DataFrame,
    feasibility: DataFrame,
    codes: list[str],
    scenario: Scenario = DEFAULT,
) -> DataFrame:
    """Every profile scored and classified in every scope under one scenario."""
    m = score_views(profiles, country_data, feasibility, codes, [scenario])
    return m.select(*MATRIX_COLUMNS)


def all_modes() -> list[str]:
    return list(MODES)
