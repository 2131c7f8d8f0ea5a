"""Six invented profiles with hand-computed scores (ties, nulls and all four quadrants)."""

from datetime import datetime
from decimal import Decimal as D

import pytest

from segscope.operators.scenarios import DEFAULT
from segscope.operators.scoring import score_views
from segscope.plans.matrix import axis_bounds_of
from segscope.plans.model import Model

T = datetime(2025, 1, 1)
CELL_SCHEMA = (
    "id string, profile_id string, country_code string, sites_nominal int, impl_addressable_pct decimal(5,2), "
    "impl_avg_ticket_usd decimal(12,2), sub_addressable_pct decimal(5,2), sub_arpu_monthly_usd decimal(12,2), "
    "impl_adjusted_impact_usd decimal(15,2), updated_at timestamp"
)
RATING_SCHEMA = (
    "id string, profile_id string, country_code string, project_type string, need_perception decimal(3,1), "
    "hw_gap decimal(3,1), similar_clients_exist decimal(3,1), bms_penetration_effect decimal(3,1), "
    "sustainment_upside decimal(3,1), updated_at timestamp"
)
FIVE_WEIGHT = DEFAULT.with_values(
    w_need=0.30, w_hw_gap=0.25, w_similar=0.20, w_bms=0.10, w_sustainment=0.15, invert_hw_gap=True
)


def _d(x):
    return None if x is None else D(str(x))


@pytest.fixture(scope="module")
def model(spark):
    # input order a, c, b, d, e, f: ties must follow this order, not the ids
    profiles = spark.createDataFrame(
        [(p, i) for i, p in enumerate(["a", "c", "b", "d", "e", "f"])], "id string, ord long"
    )
    cells = [
        ("a", "US", 100, 50, 1000, 50, 10, None),
        ("a", "MX", 300, 10, 500, 50, 20, None),
        ("c", "US", 100, 25, 2000, 25, 10, None),
        ("b", "US", 100, 25, 2000, 25, 10, 0),
        ("d", "US", 1000, 50, 1000, 50, 10, None),
        ("e", "US", None, 50, 1000, 50, 10, None),
        ("f", "CL", 10, None, 1000, 50, 100, 999999),
    ]
    cells = spark.createDataFrame(
        [(f"{p}-{c}", p, c, s, _d(ip), _d(t), _d(sp), _d(a), _d(o), T) for p, c, s, ip, t, sp, a, o in cells], CELL_SCHEMA
    )
    ratings = [
        ("a", "US", "implementation", 7, 5, 7),
        ("a", "US", "subscription", 5, None, 5),
        ("a", "MX", "implementation", 3, 3, None),
        ("c", "US", "subscription", 6, None, None),
        ("b", "US", "implementation", 2, 2, None),
        ("e", "US", "implementation", 7, 7, 7),
        ("f", "CL", "subscription", 1, 3, None),
    ]
    ratings = spark.createDataFrame(
        [(f"{p}-{c}-{t}", p, c, t, _d(n), _d(h), None, _d(b), None, T) for p, c, t, n, h, b in ratings], RATING_SCHEMA
    )
    return Model(profiles, cells, ratings, ["CL", "MX", "US"])


def _all_scope(model, scenario):
    m = score_views(None, None, None, model.codes, [scenario], facts=model.facts)
    return {r["profile_id"]: r for r in m.where("scope = 'all'").collect()}


def test_impact_and_normalizations(model):
    expected = {  # profile: impact, quantile, linear, log
        "a": (191000, 8.2, 3.5279, 9.149),
        "c": (59000, 4.6, 1.7809, 8.3618),
        "b": (59000, 6.4, 1.7809, 8.3618),
        "d": (680000, 10, 10, 10),
        "e": (0, 1, 1, 1),
        "f": (18000, 2.8, 1.2382, 7.5662),
    }
    for i, method in enumerate(["quantile", "linear", "log"]):
        rows = _all_scope(model, DEFAULT.with_values(normalization=method))
        for p, exp in expected.items():
            assert rows[p]["impact_usd"] == pytest.approx(exp[0])
            assert rows[p]["impact_score"] == pytest.approx(exp[i + 1], abs=1e-4)


def test_feasibility_and_labels(model):
    rows = _all_scope(model, DEFAULT)
    feas = {"a": 4.6, "c": 6, "b": 2, "d": None, "e": 7, "f": 1.8}
    labels = {"a": "Go now", "c": "Quick wins", "b": "Build to win", "d": None, "e": None, "f": "Park"}
    for p in feas:
        if feas[p] is None:
            assert rows[p]["feasibility"] is None
        else:
            assert rows[p]["feasibility"] == pytest.approx(feas[p], abs=1e-9)
        assert rows[p]["quadrant"] == labels[p]
    assert rows["a"]["threshold_x"] == pytest.approx(5.5)
    assert rows["a"]["threshold_y"] == pytest.approx(3.3)


def test_five_weight_scenario(model):
    rows = _all_scope(model, FIVE_WEIGHT)
    feas = {"a": 4.5598, "c": 6, "b": 3.8182, "e": 4.2308, "f": 2.8182}
    for p, v in feas.items():
        assert rows[p]["feasibility"] == pytest.approx(v, abs=1e-4)
    assert rows["d"]["feasibility"] is None


def test_max_aggregation_takes_the_largest_country(model):
    rows = _all_scope(model, DEFAULT.with_values(aggregation="max"))
    assert rows["a"]["impact_usd"] == pytest.approx(123000)


def test_axis_bounds_and_coverage(model):
    m = score_views(None, None, None, model.codes, [DEFAULT], facts=model.facts)
    b = {r["scope"]: r for r in axis_bounds_of(m).collect()}["all"]
    assert (b["x_lo"], b["x_hi"], b["y_lo"], b["y_hi"]) == (2.0, 9.0, 1.0, 6.5)
    scored = m.where("scope = 'all' and has_data").count()
    assert scored == 4


def test_single_profile_scores_middle(spark, model):
    one = model.replace(profiles=model.profiles.where("id = 'a'"))
    rows = _all_scope(one, DEFAULT)
    assert rows["a"]["impact_score"] == 5.5


def test_nothing_scorable_uses_default_thresholds(spark, model):
    none = model.replace(feasibility=model.feasibility.where("false"))
    m = score_views(None, None, None, none.codes, [DEFAULT], facts=none.facts)
    r = m.where("scope = 'all'").first()
    assert (r["threshold_x"], r["threshold_y"]) == (5.5, 5.5)
    b = {x["scope"]: x for x in axis_bounds_of(m).collect()}["all"]
    assert (b["x_lo"], b["x_hi"], b["y_lo"], b["y_hi"]) == (1.0, 10.0, 1.0, 10.0)
