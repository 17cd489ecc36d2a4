"""Exact running totals over a sorted key, without a single-task window.

A window partitioned only by a group (a label, a column name) sends every row
of that group to one task.  Instead the rows are cut into contiguous key
ranges ("buckets") whose boundaries come from a deterministic sample; each
bucket is sorted by its own task, and a small table of per-bucket totals
supplies the offset every bucket starts from.  The boundaries are literals in
the plan, so a recomputed task sees exactly the same buckets.

The input must hold distinct (group, key) rows; repeated rows are collapsed
beforehand into one row with a weight, so a hot key is a single row and can
never overload a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows one bucket (one sorting task) is sized for.
ROWS_PER_BUCKET = 2_000_000
#: Upper bound on buckets, which bounds the size of the bucket expression.
MAX_BUCKETS = 2048
#: Sampled keys per bucket used to place the boundaries.
SAMPLE_PER_BUCKET = 64


def _key_struct(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _literal_struct(values: Sequence, cols: Sequence[str], types: Sequence) -> Column:
    return F.struct(*[F.lit(v).cast(t).alias(c) for v, c, t in zip(values, cols, types)])


def _bucket_expr(bounds: list[tuple], cols: Sequence[str], types: Sequence) -> Column:
    """Number of boundaries <= the row's key tuple, by a balanced comparison tree."""
    # one column is compared as it is, which is faster; a null is below every boundary either way
    single = len(cols) == 1
    key = F.col(cols[0]) if single else _key_struct(cols)

    def bound(values: tuple) -> Column:
        return F.lit(values[0]).cast(types[0]) if single else _literal_struct(values, cols, types)

    def build(lo: int, hi: int) -> Column:
        # answer lies in [lo, hi]; bounds[i] is the first key of bucket i + 1
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key >= bound(bounds[mid - 1]), build(mid, hi)) \
            .otherwise(build(lo, mid - 1))

    return build(0, len(bounds))


def plan_buckets(df: DataFrame, key_cols: Sequence[str], n_rows: int,
                 rows_per_bucket: int = ROWS_PER_BUCKET, max_buckets: int = MAX_BUCKETS) -> Column:
    """An expression giving each row its key-range bucket, 0 for a small input."""
    n_buckets = max(1, min(max_buckets, math.ceil(n_rows / max(1, rows_per_bucket))))
    if n_buckets == 1:
        return F.lit(0)
    target = n_buckets * SAMPLE_PER_BUCKET
    modulus = 1 << 20
    keep = max(1, min(modulus, math.ceil(modulus * target / max(1, n_rows))))
    sample = (df.where(F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(modulus)) < keep)
              .select(*key_cols).distinct().collect())
    # nulls sort first, so they fall into the first bucket
    keys = sorted(key for key in map(tuple, sample) if None not in key)
    if not keys:
        return F.lit(0)
    bounds: list[tuple] = []
    for i in range(1, n_buckets):
        b = keys[min(len(keys) - 1, (i * len(keys)) // n_buckets)]
        if not bounds or b > bounds[-1]:
            bounds.append(b)
    types = [df.schema[c].dataType for c in key_cols]
    return _bucket_expr(bounds, key_cols, types)


def running_totals(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                   weight_cols: Sequence[str] = ("w",), next_of: str | None = None,
                   n_rows: int | None = None, bucket_cols: Sequence[str] | None = None,
                   max_group_rows: int | None = None, rows_per_bucket: int = ROWS_PER_BUCKET,
                   max_buckets: int = MAX_BUCKETS) -> DataFrame:
    """Add ``<w>_before`` for each weight: its sum over earlier rows of the group.

    Rows are ordered by ``order_cols`` within each ``group_cols`` group.  Key
    ranges are cut on ``bucket_cols`` (a leading part of ``order_cols``,
    all of them by default), whose values must not be null; rows equal on
    them always share a bucket.  With ``next_of`` (one of the order columns) a
    column ``next_<name>`` holds that column's value in the following row of
    the group, null on the last row.

    A caller that knows an upper bound on the rows of any one group passes it
    as ``max_group_rows``; when it is small enough, every group is simply
    sorted by one task and no count, sample or offset table is needed.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    key_cols = group_cols + list(bucket_cols or order_cols)
    small = max_group_rows is not None and max_group_rows <= rows_per_bucket
    if not small:
        if n_rows is None:
            n_rows = df.count()
        small = n_rows <= rows_per_bucket
    if small:
        win = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy(*order_cols)
        prior = win.rowsBetween(Window.unboundedPreceding, -1)
        cols = {f"{w}_before": F.coalesce(F.sum(w).over(prior), F.lit(0)) for w in weight_cols}
        if next_of:
            cols[f"next_{next_of}"] = F.lead(next_of).over(win)
        return df.withColumns(cols)
    bucket = plan_buckets(df, key_cols, n_rows, rows_per_bucket, max_buckets)
    b = df.withColumn("_bkt", bucket)

    local = Window.partitionBy("_bkt", *group_cols).orderBy(*order_cols)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = {f"_lb_{w}": F.coalesce(F.sum(w).over(before), F.lit(0)) for w in weight_cols}
    if next_of:
        local_cols["_lead"] = F.lead(next_of).over(local)
    b = b.withColumns(local_cols)

    tot_aggs = [F.sum(w).alias(f"_tot_{w}") for w in weight_cols]
    if next_of:
        tot_aggs.append(F.min(next_of).alias("_first"))
    totals = df.withColumn("_bkt", bucket).groupBy("_bkt", *group_cols).agg(*tot_aggs)
    across = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy("_bkt")
    prior = across.rowsBetween(Window.unboundedPreceding, -1)
    off_cols = {f"_off_{w}": F.coalesce(F.sum(f"_tot_{w}").over(prior), F.lit(0))
                for w in weight_cols}
    if next_of:
        off_cols["_next_first"] = F.lead("_first").over(across)
    offsets = totals.withColumns(off_cols).drop(*[f"_tot_{w}" for w in weight_cols], "_first")

    out = b.join(offsets, on=["_bkt", *group_cols], how="inner")
    final = {f"{w}_before": F.col(f"_lb_{w}") + F.col(f"_off_{w}") for w in weight_cols}
    if next_of:
        final[f"next_{next_of}"] = F.coalesce(F.col("_lead"), F.col("_next_first"))
    drop = ["_bkt", "_lead", "_next_first"] + [f"_lb_{w}" for w in weight_cols] + \
        [f"_off_{w}" for w in weight_cols]
    return out.withColumns(final).drop(*[c for c in drop if c in out.columns or c == "_bkt"])
