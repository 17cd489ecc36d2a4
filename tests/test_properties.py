"""Properties checked against brute-force versions on small generated rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.operators import folds


def brute_tree(X, y, max_leaves):
    """Best-first class-balanced tree by exhaustive search; returns split list."""
    N0, N1 = float((y == 0).sum()), float((y == 1).sum())

    def cost(n0, n1):
        a, b = n0 / N0, n1 / N1
        return a * b / (a + b) if a + b > 0 else 0.0

    def best_split(idx):
        n0, n1 = (y[idx] == 0).sum(), (y[idx] == 1).sum()
        if n0 == 0 or n1 == 0:
            return None
        best = None
        for f in range(X.shape[1]):
            col = X[idx, f]
            vals = np.unique(col[~np.isnan(col)])
            for lo, hi in zip(vals[:-1], vals[1:]):
                t = (lo + hi) / 2
                left = idx[col <= t]
                right = idx[~(col <= t)]
                l0, l1 = (y[left] == 0).sum(), (y[left] == 1).sum()
                r0, r1 = (y[right] == 0).sum(), (y[right] == 1).sum()
                g = cost(n0, n1) - cost(l0, l1) - cost(r0, r1)
                key = (round(g, 12), -f, -t)
                if best is None or key > best[0]:
                    best = (key, f, t, left, right)
        return best

    leaves = {0: (np.arange(len(y)), best_split(np.arange(len(y))))}
    splits, next_id = [], 1
    while len(leaves) < max_leaves:
        cands = [(v[1][0][0], -k, k) for k, v in leaves.items() if v[1] is not None]
        if not cands:
            break
        _, _, k = max(cands)
        idx, (key, f, t, left, right) = leaves.pop(k)
        splits.append((k, f, t))
        leaves[next_id] = (left, best_split(left))
        leaves[next_id + 1] = (right, best_split(right))
        next_id += 2
    return splits


def test_random_folds_do_not_depend_on_partitioning(spark):
    rows = [("f1" if i % 3 else "f2", f"{random.Random(i).getrandbits(40):010x}") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, TX_ID string")
    a = folds.random_folds(df, ["g"], ["TX_ID"], k=2, seed=5)
    b = folds.random_folds(df.repartition(7), ["g"], ["TX_ID"], k=2, seed=5)
    def key(r):
        return r["g"], r["TX_ID"], r["fold"], r["w"]

    assert sorted(map(key, a.collect())) == sorted(map(key, b.collect()))
    sizes = {(r["g"], r["fold"]): r["n"]
             for r in a.groupBy("g", "fold").agg(F.sum("w").alias("n")).collect()}
    assert sizes[("f1", 0)] == 200 // 2 and sizes[("f2", 0)] == 100 // 2


def test_folds_cover_rows_exactly_once(spark):
    rows = [(f"{i:04d}", i % 7 == 0) for i in range(200)] + [("0003", False)] * 4
    df = spark.createDataFrame([(t, int(y)) for t, y in rows], "TX_ID string, TX_FRAUD int")
    f = folds.stratified_folds(df, "TX_FRAUD", ["TX_ID"], k=5)
    assert f.agg(F.sum("w")).collect()[0][0] == len(rows)
    per = f.groupBy("TX_FRAUD", "fold").agg(F.sum("w").alias("n")).collect()
    for label in (0, 1):
        sizes = [r["n"] for r in per if r["TX_FRAUD"] == label]
        assert max(sizes) - min(sizes) <= 1


def test_ranks_with_many_buckets_equal_one_bucket(spark):
    from riskweave.operators.ranking import running_totals
    rows = [(i % 3, float(v), 1 + i % 4) for i, v in enumerate(random.Random(3).sample(range(5000), 600))]
    df = spark.createDataFrame(rows, "g int, v double, w long")
    one = running_totals(df, ["v"], ["g"], ["w"], next_of="v")
    many = running_totals(df, ["v"], ["g"], ["w"], next_of="v", rows_per_bucket=50)
    def key(r):
        return r["g"], r["v"], r["w_before"], r["next_v"]

    assert sorted(map(key, one.collect())) == sorted(map(key, many.collect()))
