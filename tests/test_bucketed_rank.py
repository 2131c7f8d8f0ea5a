"""Range-bucketed ranking gives exactly the single-window result."""

import pytest

from segscope.functions.expressions import MODES
from segscope.operators.scenarios import DEFAULT, LEAVES
from segscope.operators.scoring import score_views
from segscope.plans import matrix
from segscope.plans.model import Model
from segscope.sources.tables import Tables

COLS = ["scenario_id", "mode", "scope", "profile_id", "impact_usd", "impact_score", "feasibility", "has_data", "quadrant"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_buckets_equal_window(spark, data_root, folder):
    base = Model.from_tables(Tables(spark, f"{data_root}/{folder}"))
    scenarios = [DEFAULT, DEFAULT.with_values(normalization="linear"), DEFAULT.with_values(aggregation="max"), DEFAULT.with_values(w_bms=0.5, w_need=None, horizon_years=1, thresholds_mode="manual")]
    scenarios = [s.__class__(f"s{i}", s.values) for i, s in enumerate(scenarios)]
    score = lambda strategy: score_views(None, None, None, base.codes, scenarios, list(MODES), base.facts, strategy).select(COLS).collect()
    table = spark.createDataFrame([(s.scenario_id, *[s.values[n] for n, *_ in LEAVES]) for s in scenarios], "scenario_id string, " + ", ".join(f"{n} {t}" for n, _, t, _ in LEAVES))
    swept = matrix.scenario_sweep(base, table).select(COLS).collect()
    expected = score("window")
    for found in (score("buckets"), swept):
        _same(expected, found)


def _same(a, b):
    def key(r):
        return (r["scenario_id"], r["mode"], r["scope"], r["profile_id"])

    a, b = sorted(a, key=key), sorted(b, key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert key(x) == key(y)
        assert x["quadrant"] == y["quadrant"] and x["has_data"] == y["has_data"]
        assert x["impact_score"] == pytest.approx(y["impact_score"], abs=1e-12)


def test_bucketed_rank_profiles_equal_window(spark, data_root):
    base = Model.from_tables(Tables(spark, f"{data_root}/odd"))
    a = {(r["scope"], r["profile_id"]): r["rank"] for r in matrix.rank_profiles(base.replace(rank_strategy="window")).collect()}
    b = {(r["scope"], r["profile_id"]): r["rank"] for r in matrix.rank_profiles(base.replace(rank_strategy="buckets")).collect()}
    assert a == b


def test_positions_are_read_without_another_shuffle(spark, capsys):
    from pyspark.sql import functions as F

    from segscope.operators.ranking import bucketed_positions

    rows = spark.range(100).select((F.col("id") % 3).alias("view"), (F.col("id") * 7 % 100).alias("x"))
    found = bucketed_positions(rows, ["view"], [F.col("x").desc()], buckets=5, largest=F.col("x"))
    groups = {v: sorted((i * 7 % 100 for i in range(100) if i % 3 == v), reverse=True) for v in range(3)}
    expected = {(v, x, i, len(xs), xs[0]) for v, xs in groups.items() for i, x in enumerate(xs)}
    assert {tuple(r) for r in found.select("view", "x", "_pos", "_n", "_max").collect()} == expected
    found.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and "Exchange hash" not in plan
