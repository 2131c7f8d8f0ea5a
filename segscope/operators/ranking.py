"""Exact positions within large groups without sorting a whole group in one task.

A window ``partitionBy(group).orderBy(key)`` sorts each group in a single
task. When a group (a scoring view) holds hundreds of millions of rows, that
task is the job. Here the rows are instead range-partitioned on
``(group, key)`` into many buckets; Spark samples the key to balance the
buckets, and because the key ends in a unique column, ties never pile into one
bucket. Each bucket is sorted and written to the shared work folder with every
row's place in it, and a small table of per-bucket counts gives every bucket
its offset. So rows are shuffled once, and steps that read the positions again
read files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segscope.session import materialize


def bucketed_positions(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    value: Column | None = None,
    buckets: int | None = None,
    largest: Column | None = None,
) -> DataFrame:
    """Adds ``_pos`` (0-based position in the group's order) and ``_n`` (group size).

    With ``value``, also ``_before`` (sum of ``value`` over the rows before this
    one in the group) and ``_total`` (the group's sum). With a 0/1 flag as
    ``value``, ``_before`` is a flagged row's position among flagged rows. With
    ``largest``, also ``_max``, its greatest value in the group.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    x = df if value is None else df.withColumn("_val", value)
    order = [*[F.col(c) for c in group_cols], *order_cols]
    # an id is the number of the row's bucket and, in the lower 33 bits, its place there
    keyed = x.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    keyed = materialize(keyed, "buckets").withColumn("_bucket", F.shiftright("_at", 33))

    counts = keyed.groupBy(*group_cols, "_bucket").agg(
        F.count(F.lit(1)).alias("_b_n"),
        F.min("_at").alias("_b_at"),
        (F.lit(0) if value is None else F.sum("_val")).alias("_b_v"),
        (F.lit(None).cast("int") if largest is None else F.max(largest)).alias("_b_max"),
    )
    w = Window.partitionBy(*group_cols).orderBy("_bucket")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = counts.select(
        *group_cols,
        "_bucket",
        (F.coalesce(F.sum("_b_n").over(before), F.lit(0)) - F.col("_b_at")).alias("_b_off"),
        F.sum("_b_n").over(whole).alias("_n"),
        *([] if value is None else [F.coalesce(F.sum("_b_v").over(before), F.lit(0)).alias("_v_off"), F.sum("_b_v").over(whole).alias("_total")]),
        *([] if largest is None else [F.max("_b_max").over(whole).alias("_max")]),
    )
    # written, so that Spark knows how small it is and sends it to the rows
    j = keyed.join(materialize(counts, "bucket-counts"), [*group_cols, "_bucket"]).withColumn("_pos", F.col("_b_off") + F.col("_at"))
    if value is not None:
        earlier = Window.partitionBy(*group_cols, "_bucket").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        j = j.withColumn("_before", F.col("_v_off") + F.coalesce(F.sum("_val").over(earlier), F.lit(0)))
    return j.drop("_bucket", "_at", "_b_off", "_v_off", "_val")


def exact_medians(df: DataFrame, group_cols: list[str], columns: list[str]) -> DataFrame:
    """(group, ``<column>_median`` ...): exact medians of columns with small values, such as scores.

    Counts by narrow ranges of the values tell in which range the middle lies;
    only the values there are put in order. Everything else is a sum, so no
    group is sorted or held in one task. Both small results are written, so that
    Spark knows their size and can send them to the rows instead of sorting all
    rows by group.
    """
    each = F.array(*[F.struct(F.lit(c).alias("_which"), F.col(c).alias("_x")) for c in columns])
    x = df.select(*group_cols, F.inline(each)).where("_x is not null").withColumn("_range", F.floor(F.col("_x") * 1000))
    part = [*group_cols, "_which"]
    w = Window.partitionBy(*part).orderBy("_range")
    counts = x.groupBy(*part, "_range").agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.select(
        *part, "_range", "_c",
        (F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")).alias("_first"),
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )
    low, high = F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2)
    middle = materialize(counts.where((F.col("_first") <= high) & (F.col("_first") + F.col("_c") > low)).drop("_c"), "middles")
    values = x.join(middle, [*part, "_range"]).groupBy(*part, "_x").agg(F.count(F.lit(1)).alias("_c"), F.min("_first").alias("_first"), F.min("_n").alias("_n"))
    w = Window.partitionBy(*part).orderBy("_x")
    start = F.min("_first").over(w.rowsBetween(Window.unboundedPreceding, 0)) + F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")
    values = values.withColumn("_at", start)
    holds = lambda place: ((F.col("_at") <= place) & (place < F.col("_at") + F.col("_c"))).cast("int")
    share = F.col("_x") * (holds(low) + holds(high))
    medians = values.groupBy(*group_cols).agg(*[(F.sum(F.when(F.col("_which") == c, share)) / 2).alias(f"{c}_median") for c in columns])
    return materialize(medians, "medians")


def middle_rows(df: DataFrame, group_cols: list[str], amount: str, tie: str) -> DataFrame:
    """(group, ``middle``): the (amount, tie) of each group's middle row in that order, of an even number the upper one.

    Amounts are above 0. As in ``exact_medians``, counts by narrow ranges tell
    where the middle lies, and only the rows there are put in order.
    """
    x = df.select(*group_cols, F.struct(amount, tie).alias("middle"), F.floor(F.log(F.col(amount).cast("double")) * 1000).alias("_range"))
    w = Window.partitionBy(*group_cols).orderBy("_range")
    counts = x.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_c"))
    place = F.floor(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) / 2)
    first = F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")
    counts = counts.select(*group_cols, "_range", "_c", (place - first).alias("_place")).where("_place >= 0 and _place < _c")
    near = x.join(materialize(counts.drop("_c"), "middles"), [*group_cols, "_range"])
    near = near.withColumn("_at", F.row_number().over(Window.partitionBy(*group_cols).orderBy("middle")) - 1)
    return near.where("_at = _place").select(*group_cols, "middle")
