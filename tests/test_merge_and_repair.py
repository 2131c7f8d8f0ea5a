"""Merging documents into edited tables and repairing tables, against plain Python over the same tables."""

import math
from decimal import Decimal as D, InvalidOperation

import pytest
import yaml
from pyspark.sql import functions as F
from segscope.operators import quality
from segscope.operators.repair import repair_model
from segscope.plans.imports import documents_to_tables, export_documents
from segscope.plans.merge import MARKET, merge_documents, merged
from segscope.session import materialize
from segscope.sources.tables import Tables

CODES = ["CL", "MX", "US"]
PLACES = dict(zip(MARKET, ("sites.low", "sites.high", "sites.nominal", "implementation.addressable_pct", "implementation.avg_ticket_usd", "subscription.addressable_pct", "subscription.arpu_monthly_usd")))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def number(value, field):
    if value is None or isinstance(value, bool):
        return None
    try:
        unit = 1 if field.startswith("sites") else 100
        return D(math.floor(D(str(value)) * unit + D("0.5"))) / unit
    except InvalidOperation:
        return None


def test_exported_documents_import_as_the_same_tables(spark, data_root, scratch):
    t = Tables(spark, f"{data_root}/sf0.001")
    first = documents_to_tables(t.profile_docs, CODES, "2026-12-31 00:00:00")
    tables = {n: materialize(first[n], n) for n in ("profiles", "country_data", "feasibility")}
    export_documents(*tables.values(), f"{scratch}/docs")
    lines = spark.read.text(f"{scratch}/docs").select(F.col("value").alias("body"), F.get_json_object("value", "$.id").alias("id"))
    docs = lines.select(F.concat("id", F.lit(".yml")).alias("file_name"), F.lit(1).cast("long").alias("listed_pos"), "body")
    again = documents_to_tables(docs, CODES, "2026-12-31 00:00:00")
    assert tables["country_data"].count() > 100 and tables["feasibility"].count() > 100
    for name in ("country_data", "feasibility"):
        a, b = tables[name].drop("sites_rationale"), again[name].drop("sites_rationale")
        assert a.exceptAll(b).collect() == [] and b.exceptAll(a).collect() == []
    status = spark.read.json(f"{scratch}/docs").select("market_analysis.validation_status.*")
    assert {"feasibility_inputs", "bms_penetration", "by_country.US.subscription"} <= set(status.columns)


def test_repaired_tables_pass_every_constraint(spark, base, scratch):
    t = Tables(spark, base)
    report = repair_model(t.profiles, t.country_data, t.feasibility, CODES, f"{scratch}/once").collect()
    fixed = [spark.read.parquet(f"{scratch}/once/{n}") for n in ("country_data", "feasibility")]
    assert quality.check_constraints(t.profiles, *fixed, CODES).count() == 0
    assert repair_model(t.profiles, *fixed, CODES, f"{scratch}/twice").count() == 0

    ids = {r.id for r in t.profiles.select("id").collect()}
    enums = {"country_code": CODES, "project_type": ["implementation", "subscription"], "market_concentration_value": ["fragmented", "mixed", "concentrated"]}
    expected = set()
    for name, key in (("country_data", ["profile_id", "country_code"]), ("feasibility", ["profile_id", "country_code", "project_type"])):
        best, rows = {}, []
        for r in t[name].collect():
            new = r.asDict()
            for c, v in new.items():
                if c in enums and v is not None:
                    new[c] = next((x for x in enums[c] if x.lower() == v.strip().lower()), None)
                elif t[name].schema[c].dataType.simpleString() == "decimal(3,1)" and v is not None and not 1 <= v <= 7:
                    new[c] = None
            keep = r.profile_id in ids and all(new[c] is not None for c in key)
            rows.append((r, new, keep))
            if keep:
                k = tuple(new[c] for c in key)
                best[k] = max(best.get(k, (r.updated_at, r.id)), (r.updated_at, r.id))
        for r, new, keep in rows:
            if not keep or best[tuple(new[c] for c in key)][1] != r.id:
                expected.add((name, r.id, "*", "removed", None, None))
            else:
                text = lambda v: None if v is None else str(v)
                expected |= {(name, r.id, c, "cleared" if new[c] is None else "corrected", text(r[c]), text(new[c])) for c in new if new[c] != r[c]}
    assert {tuple(r) for r in report} == expected and len(report) == len(expected)


def test_documents_are_sorted_into_the_tables_and_never_sent_whole(spark, capsys):
    stored = spark.createDataFrame([("1", "a", "US", 5)], "id string, profile_id string, country_code string, sites_low int")
    fresh = spark.createDataFrame([("2", "a", "US", 6), ("3", "a", "MX", 7)], stored.schema)
    winners = spark.createDataFrame([], "table_name string, record_id string, field_name string, value string, seq long, changed_at timestamp")
    found = merged(stored, "country_data", fresh, winners, ["profile_id", "country_code"], ["sites_low"])
    assert {(r.id, r.country_code, r.sites_low) for r in found.collect()} == {("1", "US", 6), ("3", "MX", 7)}
    found.explain()
    assert capsys.readouterr().out.count("SortMergeJoin") >= 3


def test_tables_of_documents_do_not_repeat_the_validation(spark, capsys):
    bad = yaml.safe_dump({"id": "other", "display_name": "P"})  # made up: the id isn't the file's name
    docs = spark.createDataFrame([("p.yml", 0, bad)], "file_name string, listed_pos long, body string")
    found = documents_to_tables(docs, CODES, "2026-12-31 00:00:00")
    assert found["profiles"].count() == 0 and found["violations"].where("rule = 'id_matches_file'").count() == 1
    found["profiles"].explain()
    assert "Generate" not in capsys.readouterr().out
