"""Small tables with results worked out by hand."""

import math
from datetime import datetime
from decimal import Decimal as D

from segscope import jobs
from segscope.operators import identity, quality
from segscope.operators.scenarios import resolve_scenarios, validate_scenarios

RATINGS = "need_perception decimal(3,1), hw_gap decimal(3,1), similar_clients_exist decimal(3,1), bms_penetration_effect decimal(3,1), sustainment_upside decimal(3,1)"


def test_catalog_fields_overwrite_only_matched_profiles(spark):
    profiles = spark.createDataFrame([("a", "k1"), ("b", "k2"), ("c", ""), ("d", None), ("e", "gone")], "id string, kp_segment_id string")
    catalog = spark.createDataFrame(
        [("k1", "One", "text", "published", ["x"]), ("k2", None, None, None, None)],
        "segment_id string, display_name string, blurb string, status string, products_developed array<string>",
    )
    at = datetime(2026, 1, 2, 3, 4, 5)
    none = (None, None, None, [], None, None)
    rows = {r[0]: tuple(r)[1:] for r in identity.enrich_from_catalog(profiles, catalog, at).collect()}
    assert rows == {
        "a": ("One", "text", "published", ["x"], "catalog", at), "b": (None, None, None, [], "catalog", at), "c": none, "d": none, "e": none,
    }


def test_details_have_a_row_for_every_cell_and_the_overrides(spark, data_root):
    for folder in ("sf0.001", "odd"):
        base = f"{data_root}/{folder}"
        detail = {(r.profile_id, r.country_code): r for r in jobs.profile_detail(spark, base).collect()}
        revenue = jobs.adjusted_revenue(spark, base).collect()
        names = {r.id: r for r in jobs.resolve_identity(spark, base).collect()}
        blurbs = {r.segment_id: r.blurb for r in spark.read.parquet(f"{base}/segment_catalog.parquet").collect()}
        assert len(detail) == len(revenue) == jobs.profile_detail(spark, base).count()
        for r in revenue:
            d = detail[r.profile_id, r.country_code]
            assert (d.impl_usd, d.sub_usd, d.impl_final, d.sub_final) == tuple(r)[2:]
            assert (d.display_name, d.status) == (names[r.profile_id].display_name, names[r.profile_id].status)
            assert d.blurb == blurbs.get(d.kp_segment_id)


def test_every_kind_of_violation_is_reported(spark):
    profiles = spark.createDataFrame([("a",)], "id string")
    cells = spark.createDataFrame(
        [("1", "a", "US", "mixed", D("7.0")), ("2", "a", "US", None, None), ("3", "a", "us", "Mixed", D("8.5")), ("4", "gone", "US", "fragmented", D("1.0"))],
        "id string, profile_id string, country_code string, market_concentration_value string, bms_penetration_value decimal(3,1)",
    )
    fine = [D("1.0"), D("7.0"), None, D("4.0"), D("4.0")]
    ratings = spark.createDataFrame(
        [("5", "a", "US", "subscription", *fine), ("6", "a", "US", "impl", D("0.0"), *fine[1:]), ("7", "gone", "BR", "implementation", *fine)],
        f"id string, profile_id string, country_code string, project_type string, {RATINGS}",
    )
    found = sorted((r.table_name, r.record_key, r.field, r.actual) for r in quality.check_constraints(profiles, cells, ratings, ["US", "MX"]).collect())
    assert found == sorted([
        ("country_data", "a|US", "profile_id|country_code", "2"),
        ("country_data", "3", "country_code", "us"), ("country_data", "3", "market_concentration_value", "Mixed"), ("country_data", "3", "bms_penetration_value", "8.5"),
        ("country_data", "4", "profile_id", "gone"),
        ("feasibility", "6", "project_type", "impl"), ("feasibility", "6", "need_perception", "0.0"),
        ("feasibility", "7", "profile_id", "gone"), ("feasibility", "7", "country_code", "BR"),
    ])


def test_scenarios_merge_onto_the_defaults(spark):
    rows = [
        ("same", "{}"), ("broken", "{"), ("empty", None),
        ("deep", '{"impact": {"normalization": {"method": "log"}}, "feasibility": {"weights": {"hw_gap": 0.3, "similar_clients_exist": 0.1}}}'),
        ("null", '{"feasibility": {"weights": {"need_perception": null}}}'),
        ("scalar", '{"feasibility": 5}'),
        ("odd", '{"impact": {"normalization": {"method": "cubic"}}, "feasibility": {"weights": {"hw_gap": 0.5}}}'),
    ]
    table = spark.createDataFrame(rows, "scenario_id string, overrides_json string")
    names = ("normalization", "w_need", "w_hw_gap", "w_similar", "horizon_years")
    found = {r.scenario_id: tuple(r[n] for n in names) for r in resolve_scenarios(table).collect()}
    default = ("quantile", 0.6, 0.4, 0.0, 3)
    assert found == {
        "same": default, "broken": default, "empty": default, "deep": ("log", 0.6, 0.3, 0.1, 3), "null": ("quantile", None, 0.4, 0.0, 3),
        "scalar": ("quantile", None, None, None, 3), "odd": ("cubic", 0.6, 0.5, 0.0, 3),
    }
    faults = {(r.scenario_id, r.rule) for r in validate_scenarios(table).collect()}
    assert faults == {
        ("broken", "parse"), ("empty", "parse"), ("null", "weights_present"), ("scalar", "weights_present"), ("odd", "weights_sum"), ("odd", "normalization"),
    }
