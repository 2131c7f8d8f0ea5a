"""Session helpers for running the jobs locally and for tests.

On a cluster, pass the cluster's own SparkSession to the jobs; nothing here is
required there.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


# The scoring plans project hundreds of wide expressions over one grouped row
# per profile. Catalyst's constraint inference enumerates every alias of every
# constraint through such projections and can take longer than the job; the
# jobs state their filters explicitly, so nothing is lost by turning it off.
CONSTRAINT_PROPAGATION = "spark.sql.constraintPropagation.enabled"
# Java never compiles methods of more than 8000 bytes, and the scoring
# expressions make one of a whole stage that is longer. From this size on, Spark
# generates a method per operator and group of expressions instead.
METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")
# Rows with long texts make batches of up to 64 MB, which a Python worker and the
# JVM beside it both hold, some of them several times.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on (see ``CONSTRAINT_PROPAGATION`` and ``METHOD_LIMIT``)."""
    spark.conf.set(CONSTRAINT_PROPAGATION, "false")
    spark.conf.set(*METHOD_LIMIT)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "segscope") -> SparkSession:
    """A local session with settings suited to small tables and UTC timestamps."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(CONSTRAINT_PROPAGATION, "false")
        .config(*METHOD_LIMIT)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only a
    local session without one gets a fresh private folder; a cluster session
    must name a shared folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        d = tempfile.mkdtemp(prefix="segscope-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder of the shared work folder and read it back.

    This cuts the lineage like a reliable checkpoint: a lost executor re-reads
    the written files instead of recomputing the plan. Unlike
    ``DataFrame.checkpoint``, it does not derive the source plan's constraints,
    which for plans with many wide expressions costs more than the job.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with small batches (see ``BATCH_BYTES``), a setting that the session keeps."""
    df.sparkSession.conf.set(*BATCH_BYTES)
    return df.mapInArrow(function, schema)
