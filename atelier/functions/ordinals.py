"""Consecutive numbering and running values without a single-partition window.

A window with no ``partitionBy`` (or one whose partition is a hot key) sends
every row to one task.  These helpers split the order into *buckets* - a
coarse, monotone function of the ordering key such as ``request_id // 2^20``,
or the parts of a range partitioning of the order itself - compute one small summary row per bucket, carry it forward over the
buckets (a window over the summaries only, which number in the thousands
even at very large scale), and finish each bucket with an ordinary window
partitioned by bucket.  The work stays spread over all tasks whatever the
skew of the partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 1 << 20


def id_bucket(col: str, width: int = DEFAULT_BUCKET_ROWS) -> Column:
    """Bucket of a dense integer key: consecutive ranges of ``width`` ids."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def sequential_ids(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    bucket: Column | None = None,
    id_col: str = "id",
    start: int | Column = 1,
    partition_cols: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Number rows 0-gap in ``order_cols`` order (within ``partition_cols``).

    ``bucket`` must not decrease along the order.  Without one, the rows are
    range-partitioned on the order itself into ``buckets`` parts (default:
    the shuffle partition count) and the part index is the bucket, which
    stays balanced even when one time or one key holds most rows.  That
    index is fixed by checkpointing the partitioned rows to the shared
    checkpoint folder.  ``start`` may be a column (for instance a
    per-partition high-water mark plus one).
    """
    parts = list(partition_cols)
    if bucket is None:
        n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        b = (df.repartitionByRange(n, *parts, *order_cols)
             .withColumn("_bucket", F.spark_partition_id().cast("long"))
             .checkpoint())
    else:
        b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*parts) if parts else Window).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        b.join(offsets, [*parts, "_bucket"])
        .withColumn(id_col, (F.col("_offset") + F.row_number().over(within) - 1 + start_col).cast("long"))
        .drop("_bucket", "_offset")
    )


def running_sums(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    values: dict[str, Column],
    buckets: int | None = None,
) -> DataFrame:
    """Add, per row, the sum of each expression over the rows up to and including it.

    Rows are summed in ``order_cols`` order within ``partition_cols``, whose values must not be NULL.
    They are range-partitioned on both and checkpointed, as in :func:`sequential_ids`, so the rows of
    one busy key are spread over many tasks; each part starts from the sums of its key's earlier parts.
    """
    parts, names = list(partition_cols), list(values)
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    b = (df.withColumns({f"_v_{k}": v for k, v in values.items()})
         .repartitionByRange(n, *parts, *order_cols)
         .withColumn("_bucket", F.spark_partition_id())
         .checkpoint())
    earlier = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = b.groupBy(*parts, "_bucket").agg(*[F.sum(f"_v_{k}").alias(f"_s_{k}") for k in names]).select(
        *parts, "_bucket", *[F.coalesce(F.sum(f"_s_{k}").over(earlier), F.lit(0)).alias(f"_c_{k}") for k in names])
    within = Window.partitionBy(*parts, "_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return b.join(carried, [*parts, "_bucket"]).select(
        *df.columns, *[(F.col(f"_c_{k}") + F.coalesce(F.sum(f"_v_{k}").over(within), F.lit(0))).alias(k) for k in names])


def max_before(
    df: DataFrame,
    order_cols: Sequence[str],
    value_col: str,
    bucket: Column,
    out_col: str,
) -> DataFrame:
    """Add the maximum of ``value_col`` over all rows strictly earlier in order."""
    b = df.withColumn("_bucket", bucket)
    per_bucket = b.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    earlier_buckets = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_bucket", F.max("_bmax").over(earlier_buckets).alias("_carry"))
    within = Window.partitionBy("_bucket").orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (
        b.join(carried, "_bucket")
        .withColumn(out_col, F.greatest(F.col("_carry"), F.max(value_col).over(within)))
        .drop("_bucket", "_carry")
    )


def last_before(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    values: dict[str, Column],
    bucket: Column | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add, per row, the last non-NULL value of each expression over strictly earlier rows.

    "Earlier" is in ``order_cols`` order within ``partition_cols``.  The scan
    runs in two levels so one partition key holding most rows is still
    spread over many tasks: a window inside each (key, bucket), and for each
    bucket the last value carried from earlier buckets of its key, found
    over one summary row per bucket.  ``bucket`` must not decrease along the
    order within a key; without one, rows are range-partitioned on
    (key, order) and the part index is the bucket (checkpointed, as in
    :func:`sequential_ids`).
    """
    parts = list(partition_cols)
    names = list(values)
    if bucket is None:
        n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        b = (df.withColumns({f"_v_{k}": v for k, v in values.items()})
             .repartitionByRange(n, *parts, *order_cols)
             .withColumn("_bucket", F.spark_partition_id().cast("long"))
             .checkpoint())
    else:
        b = df.withColumns({f"_v_{k}": v for k, v in values.items()}).withColumn("_bucket", bucket)
    order = F.struct(*order_cols)
    summary = b.groupBy(*parts, "_bucket").agg(
        *[F.max_by(F.col(f"_v_{k}"), F.when(F.col(f"_v_{k}").isNotNull(), order)).alias(f"_s_{k}")
          for k in names])
    earlier_buckets = Window.partitionBy(*parts).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*parts, "_bucket", *[
        F.last(f"_s_{k}", ignorenulls=True).over(earlier_buckets).alias(f"_c_{k}") for k in names])
    within = Window.partitionBy(*parts, "_bucket").orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, -1)
    # NULL keys form one partition, as they do in a window, so match them null-safely.
    carry = carry.select(*[F.col(c).alias(f"_k_{c}") for c in parts], F.col("_bucket").alias("_kb"),
                         *[f"_c_{k}" for k in names])
    cond = F.col("_bucket") == F.col("_kb")
    for c in parts:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    out = b.join(carry, cond).select(
        *[c for c in b.columns if not c.startswith("_v_") and c != "_bucket"],
        *[F.coalesce(F.last(f"_v_{k}", ignorenulls=True).over(within), F.col(f"_c_{k}")).alias(k)
          for k in names])
    return out
