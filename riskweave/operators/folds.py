"""Cross-validation folds with exact sizes, computed as distributed ranks.

Both fold schemes rank rows inside a group (a label, a file) and cut the
ranks into contiguous intervals:

* stratified folds (unshuffled, rows in key order): classes are ordered by
  first appearance; a class of ``m`` rows preceded by ``o`` rows of earlier
  classes gives fold ``f`` ``m // k`` rows, plus one when
  ``(f - o) mod k < m mod k``; each class fills folds 0 to k-1 in runs;
* random folds (seeded): rows are ranked by a seeded hash of their key;
  folds 0 to k-2 get ``n // k`` rows each and the last fold the rest.

Identical copies of a row are collapsed into one row with a weight before
ranking, so a key repeated many times is cheap; a weighted row whose copies
straddle a fold boundary is split into one row per fold it touches.  The
result is a table of distinct rows with ``fold`` and ``w`` (copies in that
fold); :func:`explode_weights` turns it back into one row per copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.operators.ranking import plan_buckets, running_totals
from riskweave.session import store

#: Largest number of copies one output row is expanded into inside one task.
EXPLODE_CHUNK = 100_000
#: Rows in a range of keys that are counted together, and the most ranges.
RANGE_ROWS, KEY_RANGES = 100_000, 64


def collapse_copies(df: DataFrame, columns: Sequence[str] | None = None,
                    weight: str = "w") -> DataFrame:
    """Distinct rows of ``columns`` with ``weight`` counting their copies."""
    columns = list(columns or df.columns)
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(weight))


def explode_weights(df: DataFrame, weight: str = "w", chunk: int = EXPLODE_CHUNK) -> DataFrame:
    """One output row per copy: a row of weight ``w`` becomes ``w`` rows.

    Weights above ``chunk`` are first cut into chunks that are spread over the
    cluster, so one very frequent row is expanded by many tasks.
    """
    cols = [c for c in df.columns if c != weight]
    chunked = (df.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0), F.floor((F.col(weight) - 1) / chunk).cast("long"))))
        .withColumn("_cnt", F.least(F.lit(chunk).cast("long"),
                                    F.col(weight) - F.col("_chunk") * chunk)))
    big = chunked.where(F.col(weight) > chunk).repartition(
        F.col("_chunk"), *[F.col(c) for c in cols[:1]])
    small = chunked.where(F.col(weight) <= chunk)
    both = small.unionByName(big)
    return (both.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_cnt"))))
            .select(*cols))


def _fold_of(rank: Column, starts: Column) -> Column:
    """Index of the last interval start <= rank (starts ascending from 0)."""
    return F.size(F.filter(starts, lambda s: s <= rank)) - 1


def split_by_intervals(ranked: DataFrame, starts_col: str, total_col: str,
                       weight: str = "w", rank_col: str = "w_before",
                       fold: str = "fold") -> DataFrame:
    """Give ranks ``[r, r + w)`` their fold(s) from ascending interval starts.

    ``starts_col`` holds the first rank of each fold and ``total_col`` the
    number of ranks in the group.  A row whose copies lie in several folds
    becomes one row per fold with the copies that fall in it.
    """
    r, w = F.col(rank_col), F.col(weight)
    starts = F.col(starts_col)
    first, last = _fold_of(r, starts), _fold_of(r + w - 1, starts)
    out = ranked.withColumn("_f0", first).withColumn("_f1", last)
    out = out.withColumn(fold, F.explode(F.sequence(F.col("_f0"), F.col("_f1"))))
    start_f = F.try_element_at(starts, (F.col(fold) + 1).cast("int"))
    end_f = F.coalesce(F.try_element_at(starts, (F.col(fold) + 2).cast("int")), F.col(total_col))
    count = F.least(r + w, end_f) - F.greatest(r, start_f)
    return (out.withColumn(weight, count.cast("long"))
            .where(F.col(weight) > 0)
            .withColumn(fold, F.col(fold).cast("int"))
            .drop("_f0", "_f1", starts_col, total_col, rank_col))


def _class_starts(df: DataFrame, label: str, order_cols: Sequence[str], k: int) -> list[tuple]:
    """Each class with the first rank of every fold and its number of rows."""
    # per class: size and first key, ordered by first appearance (a handful of rows)
    classes = (df.groupBy(label).agg(F.sum("w").alias("m"),
                                      F.min(F.struct(*[F.col(c) for c in order_cols])).alias("first"))
               .collect())
    classes.sort(key=lambda row: [(v is not None, v) for v in row["first"]])
    params, offset = [], 0
    for row in classes:
        m = int(row["m"])
        sizes = [m // k + (1 if (f - offset) % k < m % k else 0) for f in range(k)]
        params.append((row[label], [sum(sizes[:f]) for f in range(k)], m))
        offset += m
    return params


def _starts_table(df: DataFrame, label: str, params: list[tuple]) -> DataFrame:
    label_type = df.schema[label].dataType.simpleString()
    return df.sparkSession.createDataFrame(
        params, f"{label} {label_type}, _starts array<long>, _total long")


def stratified_folds(df: DataFrame, label: str, order_cols: Sequence[str], k: int = 5,
                     weight: str | None = None, fold: str = "fold") -> DataFrame:
    """Unshuffled stratified k folds in ``order_cols`` order.

    ``df`` holds one row per example, or distinct rows with a ``weight``
    column counting copies.  Returns distinct rows with ``fold`` and ``w``.
    """
    if weight is None:
        df = collapse_copies(df)
        weight = "w"
    elif weight != "w":
        df = df.withColumnRenamed(weight, "w")
    order_cols = list(order_cols)
    rest = [c for c in df.columns if c not in (label, "w", *order_cols)]
    ordering = order_cols + rest
    df = df.where(F.col(label).isNotNull())
    params = _class_starts(df, label, order_cols, k)
    if not params:
        return df.withColumn(fold, F.lit(None).cast("int")).where(F.lit(False))
    ptab = _starts_table(df, label, params)
    n_rows = sum(p[2] for p in params)
    ranked = running_totals(df, ordering, group_cols=[label], weight_cols=["w"], n_rows=n_rows,
                            bucket_cols=order_cols)
    ranked = ranked.join(F.broadcast(ptab), on=label, how="inner")
    return split_by_intervals(ranked, "_starts", "_total", fold=fold)


def stratified_folds_of_rows(rows: DataFrame, label: str, key: str, k: int = 5,
                             fold: str = "fold") -> DataFrame:
    """The folds of :func:`stratified_folds` for wide rows, of which only the keys are sorted.

    ``rows`` holds one row per example and is read several times, so it should
    be stored.  A fold starts at a key: each row is compared with these few
    keys.  Rows are counted in ranges of keys first, so that only the keys of
    ranges in which a fold starts are sorted.  Only where a fold starts among
    rows with the same key are those rows ranked by their other columns.  Rows
    that are alike may stay apart; ``w`` is their number of copies.
    """
    rows = rows.where(F.col(label).isNotNull())
    placed = rows.select(label, key, plan_buckets(rows, [key], rows.count(), RANGE_ROWS, KEY_RANGES)
                         .alias("_range"))
    ranges = store(placed.groupBy(label, "_range").agg(
        F.count(F.lit(1)).alias("w"), F.min(F.struct(key))[key].alias(key)), "fold_ranges")
    params = _class_starts(ranges, label, [key], k)
    if not params:
        return rows.withColumns({fold: F.lit(None).cast("int"), "w": F.lit(1).cast("long")})
    starts = _starts_table(rows, label, params)

    def at_starts(counted: DataFrame) -> DataFrame:
        # the first fold starts before every row
        return counted.join(F.broadcast(starts), label).select(
            *counted.columns, F.explode("_starts").alias("start")).where(
            "start > 0 AND start >= w_before AND start < w_before + w")

    # one row for each class and range
    before = Window.partitionBy(label).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    opened = at_starts(ranges.withColumn("w_before", F.coalesce(F.sum("w").over(before), F.lit(0))))
    opened = opened.select(label, "_range", F.col("w_before").alias("_earlier")).distinct()
    keys = store(placed.join(F.broadcast(opened), [label, "_range"]).groupBy(
        label, "_earlier", key).agg(F.count(F.lit(1)).alias("w")), "fold_keys")
    ranked = running_totals(keys, [key], group_cols=[label, "_earlier"], bucket_cols=[key])
    # at most k rows for each class
    found = at_starts(ranked.withColumn("w_before", F.col("w_before") + F.col("_earlier"))).collect()
    number, shared = F.lit(None).cast("int"), []
    for value, first, _ in params:
        mine = [r for r in found if r[label] == value]
        passed = [F.lit(1) if r[key] is None else F.coalesce(F.col(key) >= F.lit(r[key]), F.lit(False))
                  .cast("int") for r in mine]
        number = F.when(F.col(label) == value, sum(passed, F.lit(first.count(0) - 1))).otherwise(number)
        shared += {(value, r[key], r["w_before"]) for r in mine if r["start"] > r["w_before"]}
    cut = F.lit(False)
    for value, at, _ in shared:
        cut = cut | ((F.col(label) == value) & F.col(key).eqNullSafe(F.lit(at)))
    whole = rows.where(~cut).withColumns({"w": F.lit(1).cast("long"), fold: number.cast("int")})
    if not shared:
        return whole
    offsets = F.broadcast(rows.sparkSession.createDataFrame(shared, T.StructType(
        [T.StructField("_label", rows.schema[label].dataType),
         T.StructField("_key", rows.schema[key].dataType), T.StructField("_offset", T.LongType())])))
    rest = [c for c in rows.columns if c not in (label, key)]
    local = running_totals(collapse_copies(rows.where(cut)), rest, group_cols=[label, key])
    placed = local.join(offsets, (F.col(label) == F.col("_label"))
                        & F.col(key).eqNullSafe(F.col("_key"))).withColumn(
        "w_before", F.col("w_before") + F.col("_offset")).drop("_label", "_key", "_offset")
    split = split_by_intervals(placed.join(F.broadcast(starts), label), "_starts", "_total", fold=fold)
    return whole.unionByName(split)


def seeded_hash_key(cols: Sequence[str], seed: int) -> Column:
    """A reproducible pseudo-random sort key from the row key and a seed."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def random_folds(df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str], k: int = 2,
                 seed: int = 1, weight: str | None = None, fold: str = "fold") -> DataFrame:
    """Seeded random k folds per group with sizes ``n // k`` (last fold: the rest).

    Rows are ranked by a seeded hash of ``key_cols`` (ties by the remaining
    columns), so the assignment depends only on the seed and the rows, never
    on how the input is partitioned.  A group with fewer than ``k`` rows is
    an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if weight is None:
        df = collapse_copies(df)
        weight = "w"
    elif weight != "w":
        df = df.withColumnRenamed(weight, "w")
    group_cols, key_cols = list(group_cols), list(key_cols)
    df = df.withColumn("_hkey", seeded_hash_key(key_cols, seed))
    rest = [c for c in df.columns if c not in (*group_cols, "w", "_hkey")]
    sizes = df.groupBy(*group_cols).agg(F.sum("w").alias("_total"))
    small = sizes.where(F.col("_total") < k).limit(1).collect()
    if small:
        raise ValueError(f"a group has fewer rows than the {k} folds asked for: {small[0].asDict()}")
    size = F.floor(F.col("_total") / k).cast("long")
    sizes = sizes.withColumn("_starts", F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                                                    lambda f: f.cast("long") * size))
    ranked = running_totals(df, ["_hkey", *rest], group_cols=group_cols, weight_cols=["w"],
                            bucket_cols=["_hkey"])
    ranked = ranked.join(F.broadcast(sizes), on=group_cols, how="inner")
    return split_by_intervals(ranked, "_starts", "_total", fold=fold).drop("_hkey")
