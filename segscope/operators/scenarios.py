"""Scoring scenarios: default parameters, JSON overrides and their validation.

A scenario is one complete set of scoring parameters. Overrides are partial
JSON documents merged onto the defaults: objects merge recursively; scalars,
arrays and explicit nulls replace; a document that does not parse gives the
defaults. Resolution runs in Spark on the override table (``try_parse_json``
and ``try_variant_get`` per leaf), so a table of many what-ifs resolves in one
pass, and the scoring job joins the resolved rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LABELS = {
    "high_impact_high_feas": "Go now",
    "high_impact_low_feas": "Build to win",
    "low_impact_high_feas": "Quick wins",
    "low_impact_low_feas": "Park",
}

# (output column, JSON path, Spark type, default) for every resolved leaf.
LEAVES = (
    ("mode", "impact.default_mode", "string", "full"),
    ("horizon_years", "impact.subscription_horizon_years", "int", 3),
    ("normalization", "impact.normalization.method", "string", "quantile"),
    ("w_need", "feasibility.weights.need_perception", "double", 0.6),
    ("w_hw_gap", "feasibility.weights.hw_gap", "double", 0.4),
    ("w_similar", "feasibility.weights.similar_clients_exist", "double", 0.0),
    ("w_bms", "feasibility.weights.bms_penetration_effect", "double", 0.0),
    ("w_sustainment", "feasibility.weights.sustainment_upside", "double", 0.0),
    ("invert_hw_gap", "feasibility.hw_gap.invert", "boolean", False),
    ("bms_full", "feasibility.bms_penetration_effect.by_mode.full", "string", "mixed"),
    ("bms_implementation_only", "feasibility.bms_penetration_effect.by_mode.implementation_only", "string", "negative"),
    ("bms_subscription_only", "feasibility.bms_penetration_effect.by_mode.subscription_only", "string", "positive"),
    ("aggregation", "countries_filter.aggregation", "string", "sum"),
    ("axis_mode", "display.axis_fit.mode", "string", "auto"),
    ("axis_padding", "display.axis_fit.padding", "double", 0.5),
    ("thresholds_mode", "display.quadrant_thresholds.mode", "string", "median"),
    ("threshold_impact", "display.quadrant_thresholds.impact", "double", 5.5),
    ("threshold_feasibility", "display.quadrant_thresholds.feasibility", "double", 5.5),
    ("point_size", "display.point_size", "string", "uniform"),
    ("label_hh", "display.quadrant_labels.high_impact_high_feas", "string", DEFAULT_LABELS["high_impact_high_feas"]),
    ("label_hl", "display.quadrant_labels.high_impact_low_feas", "string", DEFAULT_LABELS["high_impact_low_feas"]),
    ("label_lh", "display.quadrant_labels.low_impact_high_feas", "string", DEFAULT_LABELS["low_impact_high_feas"]),
    ("label_ll", "display.quadrant_labels.low_impact_low_feas", "string", DEFAULT_LABELS["low_impact_low_feas"]),
)
WEIGHT_COLUMNS = ("w_need", "w_hw_gap", "w_similar", "w_bms", "w_sustainment")
KNOWN_NORMALIZATIONS = ("quantile", "log", "linear")


@dataclass(frozen=True)
class Scenario:
    """One resolved parameter set (see ``LEAVES`` for names and defaults)."""

    scenario_id: str = "default"
    values: dict = field(default_factory=lambda: {name: default for name, _, _, default in LEAVES})

    def __getattr__(self, name):
        values = object.__getattribute__(self, "values")
        if name in values:
            return values[name]
        raise AttributeError(name)

    def with_values(self, **kw) -> "Scenario":
        v = dict(self.values)
        v.update(kw)
        return Scenario(self.scenario_id, v)

    def bms_sign(self, mode: str):
        return self.values.get(f"bms_{mode}")


DEFAULT = Scenario()


def _leaf(v: Column, path: str, spark_type: str, default) -> Column:
    """Value of one leaf after merging the override ``v`` onto the default."""
    parts = path.split(".")
    result = F.try_variant_get(v, "$." + path, spark_type)
    leaf_variant = F.try_variant_get(v, "$." + path, "variant")
    # The leaf itself: absent -> default; explicit null or wrong type -> null.
    expr = F.when(leaf_variant.isNull(), F.lit(default)).otherwise(result)
    # Any enclosing key that is present but not an object replaced the subtree.
    for i in range(len(parts) - 1, 0, -1):
        prefix = F.try_variant_get(v, "$." + ".".join(parts[:i]), "variant")
        replaced = prefix.isNotNull() & ~F.schema_of_variant(prefix).startswith("OBJECT")
        expr = F.when(replaced, F.lit(None)).otherwise(expr)
    return F.when(v.isNull(), F.lit(default)).otherwise(expr).cast(spark_type)


def resolve_scenarios(scenario_overrides: DataFrame) -> DataFrame:
    """One row per scenario with every parameter resolved (defaults where unset).

    ``parsed`` tells whether the override document parsed; an unparseable one
    resolves to the defaults.
    """
    v = F.try_parse_json(F.col("overrides_json"))
    parsed = scenario_overrides.select("scenario_id", v.alias("_v"))
    cols = [F.col("scenario_id"), F.col("_v").isNotNull().alias("parsed")]
    for name, path, spark_type, default in LEAVES:
        cols.append(_leaf(F.col("_v"), path, spark_type, default).alias(name))
    return parsed.select(*cols)


def validate_scenarios(scenario_overrides: DataFrame) -> DataFrame:
    """Scenario rule violations: (scenario_id, rule, actual).

    Rules: the override parses; the five weights are present and non-null and
    sum to 1 within 0.001; the normalization method is quantile, log or linear.
    """
    r = resolve_scenarios(scenario_overrides)
    w_sum = sum((F.col(c) for c in WEIGHT_COLUMNS[1:]), F.col(WEIGHT_COLUMNS[0]))
    any_null = None
    for c in WEIGHT_COLUMNS:
        any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(n)) for c, n in zip(WEIGHT_COLUMNS, _WEIGHT_KEYS)])
    checks = F.array(
        F.when(~F.col("parsed"), F.struct(F.lit("parse").alias("rule"), F.lit("unparseable JSON").alias("actual"))),
        F.when(any_null, F.struct(F.lit("weights_present").alias("rule"), missing.alias("actual"))),
        F.when(
            ~any_null & (F.abs(w_sum - F.lit(1.0)) > F.lit(0.001)),
            F.struct(F.lit("weights_sum").alias("rule"), w_sum.cast("string").alias("actual")),
        ),
        F.when(
            F.col("normalization").isNull() | ~F.col("normalization").isin(*KNOWN_NORMALIZATIONS),
            F.struct(F.lit("normalization").alias("rule"), F.coalesce(F.col("normalization"), F.lit("null")).alias("actual")),
        ),
    )
    return r.select("scenario_id", F.explode(F.array_compact(checks)).alias("v")).select("scenario_id", "v.rule", "v.actual")


_WEIGHT_KEYS = ("need_perception", "hw_gap", "similar_clients_exist", "bms_penetration_effect", "sustainment_upside")
