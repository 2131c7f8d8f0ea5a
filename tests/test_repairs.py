"""Edits at the limits of their columns, drift between documents and tables, and imports of unclean input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from segscope import jobs
from segscope.operators import quality
from segscope.plans import imports

NOW = dt.datetime(2026, 1, 1)


BODY = """id: a
display_name: A
market_analysis:
  by_country:
    US:
      sites: {low: 1, high: 9, nominal: "25"}
  feasibility_inputs: {need_perception: 5.5}
"""


def test_repeated_estimates_give_one_document(spark):
    row = lambda n: ("a", "MX", 1, n, n, 1.0, 1.0, 1.0, 1.0)
    estimates = spark.createDataFrame([row(5), row(9)], "profile_id string, country_code string, sites_low int, sites_high int, sites_nominal int, impl_addressable_pct double, impl_avg_ticket_usd double, sub_addressable_pct double, sub_arpu_monthly_usd double")
    docs = imports.estimated_documents(estimates).collect()
    assert len(docs) == 1 and docs[0].market_analysis.by_country["MX"].sites.nominal == 9


def test_broken_table_starts_the_fallback(spark, scratch, data_root):
    with open(f"{scratch}/profiles.parquet", "w") as f:
        f.write("not a table")
    feed = spark.read.parquet(f"{data_root}/sf0.001/profile_docs.parquet")
    tables, source, error = imports.load_model(spark, scratch, feed, ["CL", "MX", "US"], "2026-01-01 00:00:00")
    assert source == "documents" and error and tables["profiles"].count() > 0


def test_ingest_reports_missing_files(spark, scratch, data_root):
    records = jobs.ingest_documents(spark, f"{data_root}/sf0.01", f"{scratch}/errors").count()
    feed = spark.read.parquet(f"{data_root}/sf0.01/profile_docs.parquet").where("listed_pos is not null")
    assert records + spark.read.json(f"{scratch}/errors").count() == feed.count()


@pytest.mark.parametrize("fault", ["none", "type", "part"])
def test_load_model_checks_types_in_every_part(spark, scratch, data_root, fault):
    source = f"{data_root}/sf0.001"
    for name in ("profiles", "country_data", "feasibility", "feasibility_descriptions"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "country_data" and fault == "type":
            table = table.withColumn("sites_nominal", F.col("sites_nominal").cast("string"))
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    if fault == "part":
        with open(f"{scratch}/feasibility.parquet/part-broken.parquet", "w") as f:
            f.write("made up for the test: not a Parquet file")
    feed = spark.read.parquet(f"{source}/profile_docs.parquet")
    tables, origin, error = imports.load_model(spark, scratch, feed, ["CL", "MX", "US"], "2026-01-01 00:00:00")
    assert (origin, error is None) == (("tables", True) if fault == "none" else ("documents", False))
    assert tables["country_data"].count() > 0
