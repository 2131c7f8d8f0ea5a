"""Session settings the jobs rely on, and the Parquet lineage cut."""

import pyarrow as pa
from pyspark.sql import functions as F

from segscope import jobs
from segscope.session import CONSTRAINT_PROPAGATION, map_batches, materialize, prepare


def test_job_turns_off_constraint_propagation(spark, data_root):
    spark.conf.set(CONSTRAINT_PROPAGATION, "true")
    try:
        df = jobs.priority_matrix(spark, f"{data_root}/sf0.001")
        assert spark.conf.get(CONSTRAINT_PROPAGATION) == "false"
        assert df.count() > 0
    finally:
        spark.conf.set(CONSTRAINT_PROPAGATION, "false")


def test_materialize_round_trips_rows(spark):
    rows = [(1, "a", None), (2, None, 2.5), (2, None, 2.5), (3, "ü", -0.0)]
    df = spark.createDataFrame(rows, "k int, s string, x double")
    out = materialize(df, "roundtrip")
    assert out.schema == df.schema
    assert sorted(out.collect(), key=repr) == sorted(df.collect(), key=repr)
    assert out.rdd.toDebugString().decode().count("ParallelCollectionRDD") == 0


def test_long_stages_stay_compiled(spark):
    """Java doesn't compile methods above 8000 bytes, so Spark must not generate them."""
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    prepare(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_long_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"rows": pa.array([b.num_rows], pa.int64()), "size": pa.array([b.nbytes], pa.int64())})

    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = map_batches(texts, sizes, "rows long, size long").collect()
    assert sum(r.rows for r in found) == 2000 and max(r.size for r in found) < 5_000_000
