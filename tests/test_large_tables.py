"""Steps that work differently on large tables give the same results as on small ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.operators import folds


def test_folds_of_wide_rows_equal_those_of_ranked_rows(spark):
    # made up for the test: some ids are shared by many rows, others are missing
    rows = [(None if i % 40 == 0 else f"id{i % 17 if i % 3 else i:03}", int(i % 7 == 0), i % 11)
            for i in range(400)]
    df = spark.createDataFrame(rows, "TX_ID string, y int, x int")
    count = lambda f: {tuple(r) for r in f.groupBy("TX_ID", "y", "x", "fold").agg(F.sum("w")).collect()}
    want = folds.stratified_folds(df, "y", ["TX_ID"], k=5)
    assert count(folds.stratified_folds_of_rows(df, "y", "TX_ID", k=5)) == count(want)


def test_folds_rank_only_the_ids_near_their_starts(spark, monkeypatch):
    monkeypatch.setattr(folds, "RANGE_ROWS", 50)
    ranked, rank = [], folds.running_totals
    monkeypatch.setattr(folds, "running_totals", lambda df, *a, **k: ranked.append(df.count()) or rank(
        df, *a, **k))
    # made up for the test: every hundredth id belongs to two rows, in different classes or not
    rows = [(None if i < 3 else f"id{i - (i % 100 == 1):05}", int(i % 9 == 0), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "TX_ID string, y int, x int")
    count = lambda f: {tuple(r) for r in f.groupBy("TX_ID", "y", "x", "fold").agg(F.sum("w")).collect()}
    found = count(folds.stratified_folds_of_rows(df, "y", "TX_ID", k=5))
    assert sum(ranked) < 1000
    assert found == count(folds.stratified_folds(df, "y", ["TX_ID"], k=5))


def test_wide_dimensions_are_joined_last(spark):
    from riskweave.operators.enrich import enrich

    fact = spark.createDataFrame([(1, 7), (2, None)], "a long, b long")
    dims = {"wide": spark.createDataFrame([(1, "x", "y"), (1, "z", "y")], "a long, p string, q string"),
            "slim": spark.createDataFrame([(7, 0.5)], "b long, r double")}
    out = enrich(fact, dims, [("wide", "a"), ("slim", "b")])
    assert out.columns == ["a", "b", "p", "q", "r"]
    assert sorted(map(tuple, out.collect())) == [
        (1, 7, "x", "y", 0.5), (1, 7, "z", "y", 0.5), (2, None, None, None, None)]
    plan = out._jdf.queryExecution().analyzed().toString()
    assert plan.index("Join LeftOuter, ((a#") < plan.index("Join LeftOuter, ((b#")
