"""Profiles of transaction tables: class counts, rates, numeric summaries, audits.

Every profile is a grouped aggregate with map-side partial aggregation, so
a hot group (a marketplace merchant, the genuine class) is combined inside
each task before the shuffle.  Exact quartiles use distributed ranks
(:mod:`riskweave.operators.ranking`) instead of an aggregate that buffers a
whole column in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.columns import nan_to_null, safe_ratio
from riskweave.operators.ranking import running_totals

QUARTILES = (0.25, 0.5, 0.75)


def labelled(df: DataFrame, label: str = "TX_FRAUD") -> DataFrame:
    return df.where(F.col(label).isNotNull())


def class_counts(df: DataFrame, label: str = "TX_FRAUD", by: Sequence[str] = ()) -> DataFrame:
    """Rows per non-null label value (optionally per ``by`` group), as ``n``."""
    return (labelled(df, label).groupBy(*by, label)
            .agg(F.count(F.lit(1)).alias("n")))


def balanced_weights(df: DataFrame, label: str = "TX_FRAUD") -> DataFrame:
    """Class weights ``N / (k * n_class)`` that make every class weigh the same."""
    counts = class_counts(df, label)
    whole = Window.partitionBy()
    return (counts.withColumn("_N", F.sum("n").over(whole))
            .withColumn("_k", F.count(F.lit(1)).over(whole))
            .withColumn("weight", F.col("_N") / (F.col("_k") * F.col("n")))
            .select(label, "n", "weight"))


def fraud_rate(df: DataFrame, by: Sequence[str | Column], label: str = "TX_FRAUD") -> DataFrame:
    """Labelled rows, frauds and their ratio per group (null keys form a group)."""
    return (labelled(df, label).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(label) == 1).alias("n_fraud"))
            .withColumn("fraud_rate", safe_ratio(F.col("n_fraud"), F.col("n_rows"))))


def top_by_fraud(df: DataFrame, key: str, k: int, label: str = "TX_FRAUD") -> DataFrame:
    """The ``k`` keys with most frauds (ties by key), ranked from 1."""
    rates = fraud_rate(df, [key], label)
    ranked = rates.orderBy(F.col("n_fraud").desc(), F.col(key).asc()).limit(k)
    return ranked.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_fraud").desc(), F.col(key).asc())).cast("int"))


def unpivot_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
                   name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form: one row per input row and column, values as double, NaN as null."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.lit(i).alias("position"),
                 nan_to_null(F.col(c).cast("double")).alias(value))
        for i, c in enumerate(columns)]))
    return df.select(*by, pairs.alias("_p")).select(*by, "_p.*")


def _shifted(long: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``_shift``, the group's minimum, so moments are taken of small deviations.

    Large values (ids near 1e12) lose most of their variance to cancellation
    when squared directly; subtracting a value of the group first keeps the
    mean and standard deviation accurate to full double precision.
    """
    shift = long.groupBy(*keys).agg(F.min(value).alias("_shift"))
    return long.join(shift, on=list(keys), how="left")


def _moment_aggs(value: str) -> list[Column]:
    v = F.col(value)
    d = v - F.col("_shift")
    return [F.count(v).alias("n"), (F.first("_shift") + F.avg(d)).alias("mean"),
            F.stddev_samp(d).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")]


def _moments(long: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return _shifted(long, keys, value).groupBy(*keys).agg(*_moment_aggs(value))


def exact_quantiles(long: DataFrame, keys: Sequence[str], value: str = "value",
                    quantiles: Sequence[float] = QUARTILES) -> DataFrame:
    """Quantiles by linear interpolation at ``q * (n - 1)``, computed exactly.

    Values are counted per (key, value), ranked with distributed running
    totals, and only the order statistics that the quantiles need are
    picked out by a join with a small table of target ranks.
    """
    keys = list(keys)
    counts = (long.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("w")))
    ranked = running_totals(counts, [value], group_cols=keys, weight_cols=["w"])
    sizes = counts.groupBy(*keys).agg(F.sum("w").alias("_n"))
    targets = []
    for i, q in enumerate(quantiles):
        pos = F.lit(q) * (F.col("_n") - 1)
        targets.append(F.struct(F.lit(i).alias("qi"), pos.alias("pos"),
                                F.floor(pos).cast("long").alias("lo"),
                                F.ceil(pos).cast("long").alias("hi")))
    t = sizes.select(*keys, F.explode(F.array(*targets)).alias("_t")).select(*keys, "_t.*")
    t = t.select(*keys, "qi", "pos", "lo", F.lit("lo").alias("side"), F.col("lo").alias("rank")) \
        .unionByName(t.select(*keys, "qi", "pos", "lo", F.lit("hi").alias("side"),
                              F.col("hi").alias("rank")))
    t = t.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "qi", "pos", "lo", "side", "rank")
    r = ranked.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                      F.col(value).alias("v"), "w_before", "w")
    cond = [F.col(f"_r_{k}") == F.col(f"_t_{k}") for k in keys] + [
        F.col("w_before") <= F.col("rank"), F.col("rank") < F.col("w_before") + F.col("w")]
    picked = t.join(r, cond, "inner").select(
        *[F.col(f"_t_{k}").alias(k) for k in keys], "qi", "pos", "lo", "side", "v")
    wide = picked.groupBy(*keys, "qi", "pos", "lo").agg(
        F.first(F.when(F.col("side") == "lo", F.col("v")), ignorenulls=True).alias("v_lo"),
        F.first(F.when(F.col("side") == "hi", F.col("v")), ignorenulls=True).alias("v_hi"))
    frac = F.col("pos") - F.col("lo")
    wide = wide.withColumn("q", F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac)
    return wide.groupBy(*keys).pivot("qi", list(range(len(quantiles)))).agg(F.first("q"))


def describe_numeric(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
                     exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per numeric column.

    NaN counts as missing.  ``exact`` quartiles interpolate linearly between
    order statistics; otherwise ``percentile_approx`` with the given
    accuracy (rank error about ``n / accuracy``) is used in the same pass as
    the moments.  Columns with no values give nulls.
    """
    by = list(by)
    long = unpivot_values(df, columns, by)
    keys = [*by, "column_name", "position"]
    if exact:
        stats = _moments(long, keys, "value")
        quant = exact_quantiles(long, keys, "value")
        quant = quant.select(*keys, *[F.col(str(i)).alias(n)
                                      for i, n in enumerate(("p25", "p50", "p75"))])
        out = stats.join(quant, on=keys, how="left")
    else:
        out = _shifted(long, keys, "value").groupBy(*keys).agg(
            *_moment_aggs("value"),
            F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"))
        out = out.select(*keys, "n", "mean", "std", "min",
                         *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))],
                         "max")
    if not by:  # without any rows, every column still gets its row
        named = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                                "column_name string, position int")
        out = named.join(out, keys, "left").fillna(0, ["n"])
    return out.select(*keys, "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def quantile_cuts(df: DataFrame, columns: Sequence[str], n_bins: int = 32,
                  accuracy: int = 10000, name: str = "feature") -> DataFrame:
    """Approximate cut points at ``q = i / n_bins`` (i = 1 .. n_bins - 1) per column."""
    qs = [i / n_bins for i in range(1, n_bins)]
    long = unpivot_values(df, columns, name=name)
    cuts = (long.where(F.col("value").isNotNull()).groupBy(name, "position")
            .agg(F.percentile_approx("value", qs, accuracy).alias("_cuts")))
    return cuts.select(name, "position", F.posexplode("_cuts").alias("_i", "cut")) \
        .select(name, "position", (F.col("_i") + 1).cast("int").alias("bin"), "cut")


def null_counts(df: DataFrame, columns: Sequence[str], name: str = "feature") -> DataFrame:
    """Rows, missing values (NaN included) and missing share per column, one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(nan_to_null(F.col(c).cast("double")).isNull()).alias(f"_n{i}")
             for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.lit(i).alias("position"), F.col(f"_n{i}").alias("n_null"))
        for i, c in enumerate(columns)]))
    return (wide.select(F.col("_rows").alias("n_rows"), pairs.alias("_p"))
            .select(F.col(f"_p.{name}"), F.col("_p.position").cast("int").alias("position"), "n_rows",
                    "_p.n_null")
            .withColumn("null_share", safe_ratio(F.col("n_null"), F.col("n_rows"))))


def cardinality(df: DataFrame, columns: Sequence[str], name: str = "feature") -> DataFrame:
    """Exact distinct non-null values (numeric equality), thresholds, min and max."""
    long = unpivot_values(df, columns, name=name).where(F.col("value").isNotNull())
    # distinct values first (a shuffle of distinct pairs), then counts per column
    distinct = long.select(name, "position", "value").distinct()
    stats = distinct.groupBy(name, "position").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))
    every = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                            f"{name} string, position int")
    out = every.join(stats, on=[name, "position"], how="left")
    return out.select(
        name, "position",
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        F.greatest(F.coalesce(F.col("n_distinct"), F.lit(0)) - 1, F.lit(0)).cast("long")
        .alias("n_thresholds"),
        "min_value", "max_value")


def key_audit(dim: DataFrame, key: str) -> DataFrame:
    """Null keys, distinct and repeated keys, extra copies and conflicting keys."""
    cols = dim.columns
    rows = dim.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = rows.groupBy(key).agg(F.sum("_copies").alias("_rows"),
                                    F.count(F.lit(1)).alias("_variants"))
    keyed = F.col(key).isNotNull()
    return per_key.agg(
        F.sum("_rows").alias("n_rows"),
        F.coalesce(F.sum(F.when(~keyed, F.col("_rows"))), F.lit(0)).alias("n_null_keys"),
        F.count_if(keyed).alias("n_distinct_keys"),
        F.count_if(keyed & (F.col("_rows") >= 2)).alias("n_repeated_keys"),
        (F.sum("_rows") - F.sum("_variants")).alias("n_extra_copies"),
        F.count_if(keyed & (F.col("_variants") >= 2)).alias("n_conflicting_keys"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
        "n_rows", "n_null_keys", "n_distinct_keys", "n_repeated_keys", "n_extra_copies",
        "n_conflicting_keys")])


def match_report(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """How many fact rows match no, one or several dimension rows on ``key``."""
    matches = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_m"))
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    joined = per_key.join(matches, on=key, how="left")
    m = F.coalesce(F.col("_m"), F.lit(0))
    has_key = F.col(key).isNotNull()
    return joined.agg(
        F.sum("_rows").alias("n_rows"),
        F.sum(F.when(~has_key, F.col("_rows"))).alias("n_null_key"),
        F.sum(F.when(has_key & (m == 0), F.col("_rows"))).alias("n_unmatched"),
        F.sum(F.when(has_key & (m == 1), F.col("_rows"))).alias("n_matched_once"),
        F.sum(F.when(has_key & (m >= 2), F.col("_rows"))).alias("n_matched_many"),
        F.sum(F.col("_rows") * F.greatest(m, F.lit(1))).alias("n_joined_rows"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
        "n_rows", "n_null_key", "n_unmatched", "n_matched_once", "n_matched_many",
        "n_joined_rows")])


def file_inventory(df: DataFrame, prefix: str, file_col: str = "source_file",
                   label: str = "TX_FRAUD") -> DataFrame:
    """Files whose name starts with ``prefix``: rows, labelled rows, frauds, order."""
    chosen = df.where(F.col(file_col).startswith(prefix))
    inv = chosen.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.col(label)).alias("n_labelled"),
        F.count_if(F.col(label) == 1).alias("n_fraud"))
    return inv.withColumn("file_order", F.row_number().over(Window.orderBy(file_col)).cast("int"))
