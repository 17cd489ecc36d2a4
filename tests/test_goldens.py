"""Small hand-built inputs whose answers follow from the definitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.functions.columns import parse_local_timestamp, truncate_toward_zero
from riskweave.operators import folds, profile
from riskweave.operators.enrich import left_join_dimension
from riskweave.plans.tree_jobs import choose_budget


def test_truncation_toward_zero_keeps_nulls(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (-0.4,), (None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(truncate_toward_zero("x")).collect()]
    assert got == [2, -2, 0, None, None]


def test_timestamp_layouts_and_bad_text(spark):
    rows = [("2023-01-02 03:04:05",), ("2023-01-02T03:04:05",), ("2023-13-02 03:04:05",),
            ("",), (None,), ("02/01/2023",)]
    df = spark.createDataFrame(rows, "ts string")
    got = [r[0] for r in df.select(parse_local_timestamp("ts")).collect()]
    assert str(got[0]) == "2023-01-02 03:04:05" and got[0] == got[1]
    assert got[2:] == [None, None, None, None]


def test_left_join_keeps_unmatched_multiplies_repeats_and_null_matches_nothing(spark):
    fact = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k long, f string")
    dim = spark.createDataFrame([(1, "x"), (1, "x"), (None, "n")], "k long, d string")
    out = sorted(left_join_dimension(fact, dim, "k").collect(), key=lambda r: r["f"])
    assert [(r["f"], r["d"]) for r in out] == [("a", "x"), ("a", "x"), ("b", None), ("c", None)]


def test_join_renames_clashing_columns(spark):
    fact = spark.createDataFrame([(1, "a")], "k long, name string")
    dim = spark.createDataFrame([(1, "b")], "k long, name string")
    out = left_join_dimension(fact, dim, "k")
    assert out.columns == ["k", "name_x", "name_y"]


def test_describe_quartiles_interpolate_and_skip_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    r = profile.describe_numeric(df, ["v"]).collect()[0]
    assert r["n"] == 4 and r["mean"] == 4.0
    assert r["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 4.75)


def test_describe_of_an_empty_column_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    r = profile.describe_numeric(df, ["v"]).collect()[0]
    assert r["n"] == 0 and r["mean"] is None and r["p50"] is None


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,)] * 7 + [(1,)] * 3, "TX_FRAUD int")
    got = {r["TX_FRAUD"]: r["weight"] for r in profile.balanced_weights(df).collect()}
    assert got[0] == pytest.approx(5 / 7) and got[1] == pytest.approx(5 / 3)


def test_random_fold_sizes_and_too_few_rows(spark):
    df = spark.createDataFrame([("g", f"id{i:02d}") for i in range(11)], "g string, TX_ID string")
    f = folds.random_folds(df, ["g"], ["TX_ID"], k=3, seed=7)
    sizes = sorted((r["fold"], r["n"]) for r in f.groupBy("fold").agg(F.sum("w").alias("n")).collect())
    assert [n for _, n in sizes] == [3, 3, 5]
    two = spark.createDataFrame([("g", "a"), ("g", "b")], "g string, TX_ID string")
    with pytest.raises(ValueError):
        folds.random_folds(two, ["g"], ["TX_ID"], k=3, seed=7)


def test_stratified_fold_sizes(spark):
    rows = [(f"a{i:02d}", 0) for i in range(7)] + [(f"b{i:02d}", 1) for i in range(6)]
    df = spark.createDataFrame(rows, "TX_ID string, TX_FRAUD int")
    f = folds.stratified_folds(df, "TX_FRAUD", ["TX_ID"], k=5)
    got = {(r["TX_FRAUD"], r["fold"]): r["n"]
           for r in f.groupBy("TX_FRAUD", "fold").agg(F.sum("w").alias("n")).collect()}
    assert [got.get((0, i), 0) for i in range(5)] == [2, 2, 1, 1, 1]
    assert [got.get((1, i), 0) for i in range(5)] == [1, 1, 2, 1, 1]


def test_copies_that_straddle_a_fold_boundary_are_split(spark):
    # one id repeated four times among two others, two folds of sizes 3 and 3
    rows = [("a", 0), ("b", 0), ("b", 0), ("b", 0), ("b", 0), ("c", 0)]
    df = spark.createDataFrame(rows, "TX_ID string, TX_FRAUD int")
    f = folds.stratified_folds(df, "TX_FRAUD", ["TX_ID"], k=2)
    got = sorted((r["TX_ID"], r["fold"], r["w"]) for r in f.collect())
    assert got == [("a", 0, 1), ("b", 0, 2), ("b", 1, 2), ("c", 1, 1)]
    assert folds.explode_weights(f).count() == 6


def test_leaf_budget_choice():
    gaps = [{"leaves": 2, "gap": 0.01}, {"leaves": 3, "gap": -0.02}, {"leaves": 4, "gap": -0.02},
            {"leaves": 5, "gap": 0.0}]
    assert choose_budget(gaps)[0] == 3
    assert choose_budget([{"leaves": i, "gap": None} for i in range(2, 16)])[0] == 8


# rows (x1, x2, label) = (0,0,0), (0,1,0), (1,0,0), (1,1,1); slot 7 is the always-zero slot
AND_ROWS = [(0.0, 0.0, 0.0, 7, 7, 7, 7, 0), (0.0, 1.0, 0.0, 7, 7, 7, 7, 0),
            (1.0, 0.0, 0.0, 7, 7, 7, 7, 0), (1.0, 1.0, 0.0, 7, 7, 7, 7, 1)]


def test_numeric_casts_leave_text_and_timestamps_alone(spark):
    from riskweave.functions.columns import numeric_columns, numeric_to_double, numeric_truncate

    df = spark.createDataFrame([(1, 2.7, "x", True)], "a int, b double, c string, d boolean")
    assert numeric_columns(df) == ["a", "b"]
    assert numeric_columns(df, include_boolean=True) == ["a", "b", "d"]
    doubled = numeric_to_double(df)
    assert dict(doubled.dtypes) == {"a": "double", "b": "double", "c": "string", "d": "boolean"}
    cut = numeric_truncate(doubled).collect()[0]
    assert (cut["a"], cut["b"], cut["c"], cut["d"]) == (1, 2, "x", True)


def test_hard_label_auc_is_null_with_one_class(spark):
    from riskweave.functions.columns import confusion_aggs, hard_label_auc

    df = spark.createDataFrame([(0, 0), (0, 1)], "y int, p int")
    c = df.agg(*confusion_aggs("y", "p")).collect()[0]
    got = spark.range(1).select(hard_label_auc(*[F.lit(c[k]) for k in ("tp", "fp", "tn", "fn")]))
    assert got.collect()[0][0] is None
