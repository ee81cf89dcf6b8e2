"""Resolving a log of field patches per row as if applied one at a time.

For one row (key), a patch request sees the field values left by the
earlier *applied* patches of that key, or the initial row.  Per field that
is a window look-back: the last applied value of the field before the
request, wrapped in a struct so that an explicit NULL counts as a value.
A request is ``unchanged`` when every field it sets already has that value,
``updated`` otherwise; ``updated_at`` moves only on ``updated``.

The look-back is :func:`atelier.functions.ordinals.last_before`: a window per
(row key, bucket) plus a carry over per-bucket summaries, so a row that draws
most of the requests is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.functions.ordinals import id_bucket, last_before


def _look_back(key: str, order: list[str]):
    """The last value before each request, in buckets that do not decrease along the order."""
    if order[0] == "request_id":
        bucket = id_bucket("request_id")
    else:
        bucket = F.datediff(F.col(order[0]).cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return lambda df, values: last_before(df, [key], order, values, bucket)


def resolve_patches(
    requests: DataFrame,
    key: str,
    fields: Sequence[str],
    blocked: Column,
    order: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Add current values, outcome and images to a per-key patch log.

    ``requests`` holds one row per request with ``request_id``,
    ``received_at``, ``key``, ``init_<f>`` and ``init_updated_at`` (the row
    before any request), and for each field ``has_<f>`` and ``new_<f>``.
    ``blocked`` is the outcome of checks that stop a request before it
    touches the row (NULL when none).  Adds ``cur_<f>``, ``outcome``,
    ``cur_updated_at`` and ``after_<f>``.  ``order`` names the columns that
    give the order in which the requests apply (call order by default).
    """
    r = requests.withColumn("_blocked", blocked)
    applied = F.col("_blocked").isNull()
    patched = {f"_last_{f}": F.when(applied & F.col(f"has_{f}"), F.struct(F.col(f"new_{f}").alias("v")))
               for f in fields}
    look_back = _look_back(key, list(order))
    r = look_back(r, patched)
    r = r.select("*", *[F.when(F.col(f"_last_{f}").isNull(), F.col(f"init_{f}"))
                        .otherwise(F.col(f"_last_{f}")["v"]).alias(f"cur_{f}") for f in fields]) \
        .drop(*patched)
    changed = F.lit(False)
    for f in fields:
        changed = changed | (F.col(f"has_{f}") & ~F.col(f"new_{f}").eqNullSafe(F.col(f"cur_{f}")))
    r = r.withColumn("outcome", F.coalesce(F.col("_blocked"),
                                           F.when(changed, "updated").otherwise("unchanged")))
    r = look_back(r, {"_last_update": F.when(F.col("outcome") == "updated", F.col("received_at"))})
    r = r.withColumn("cur_updated_at", F.coalesce(F.col("_last_update"), F.col("init_updated_at"))) \
        .drop("_last_update")
    return r.select(
        "*",
        *[F.when(F.col(f"has_{f}"), F.col(f"new_{f}")).otherwise(F.col(f"cur_{f}")).alias(f"after_{f}")
          for f in fields],
    ).drop("_blocked")


def first_effective_delete(deletes: DataFrame, key: str,
                           order: Sequence[str] = ("request_id",)) -> DataFrame:
    """Per key, the order position (a struct of ``order``) of the first delete that succeeds."""
    return deletes.groupBy(key).agg(F.min(F.struct(*order)).alias("deleted_at"))
