"""Jobs without a fixed answer, checked against the laws their results must obey."""

import tempfile
from pathlib import Path

import numpy as np
import pytest
from compare import duck

from riskweave.plans import reports, tree_jobs
from riskweave.plans.reference_sql import reference_sql
from riskweave.schemas import SCORING_NUMERIC, TREE_FEATURES


def _rank_ok(sorted_vals: np.ndarray, v: float, target: float, slack: float) -> bool:
    lo = np.searchsorted(sorted_vals, v, side="left")
    hi = np.searchsorted(sorted_vals, v, side="right") - 1
    if lo > hi:
        return False
    return lo - slack <= target <= hi + slack


def test_approximate_profile(spark, data_root):
    d = data_root / "sf0.001"
    enriched = duck(d, reference_sql("enrich_scoring_transactions"))
    exact = {r["column_name"]: r for r in reports.describe_scoring_numeric(spark, str(d)).collect()}
    for r in reports.describe_numeric_approx(spark, str(d)).collect():
        col = r["column_name"]
        vals = np.sort(enriched[col].astype(float).dropna().to_numpy())
        n = len(vals)
        assert r["n"] == n == exact[col]["n"]
        assert r["mean"] == pytest.approx(exact[col]["mean"]) and r["max"] == exact[col]["max"]
        for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(vals, r[key], q * (n - 1), 0.01 * n), (col, key)
    assert set(exact) == set(SCORING_NUMERIC)


def test_quantile_cuts(spark, data_root):
    d = data_root / "sf0.001"
    rows = duck(d, reference_sql("select_tree_features"))
    rows = rows[rows.TX_FRAUD.notna()]
    cuts = {}
    for r in reports.feature_quantile_bins(spark, str(d)).collect():
        cuts.setdefault(r["feature"], {})[r["bin"]] = r["cut"]
    for f in TREE_FEATURES:
        vals = np.sort(rows[f].astype(float).dropna().to_numpy())
        n = len(vals)
        got = [cuts[f][i] for i in range(1, 32)]
        assert got == sorted(got)
        for i, c in enumerate(got, start=1):
            assert _rank_ok(vals, c, i / 32 * n, 0.01 * n + 1), (f, i)


@pytest.fixture(scope="module")
def tree_run(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-tree-", dir="/tmp")
    scores = tree_jobs.tree_fraud_scoring(spark, str(data_root / "sf0.001"), out_dir=out).collect()
    return out, scores


def test_sweep_laws(spark, data_root, tree_run):
    out, _ = tree_run
    sweep = spark.read.parquet(f"{out}/leaf_budget_sweep").collect()
    assert sorted(r["leaves"] for r in sweep) == list(range(2, 16))
    for r in sweep:
        if r["train_auc"] is not None and r["valid_auc"] is not None:
            assert r["gap"] == r["train_auc"] - r["valid_auc"]
            assert 0 <= r["train_auc"] <= 1 and 0 <= r["valid_auc"] <= 1
    cv = tree_jobs.two_leaf_tree_cv(spark, str(data_root / "sf0.001")).collect()
    two = next(r for r in sweep if r["leaves"] == 2)
    assert two["train_auc"] == pytest.approx(np.mean([r["train_auc"] for r in cv]))
    assert two["valid_auc"] == pytest.approx(np.mean([r["valid_auc"] for r in cv]))
    chosen = spark.read.parquet(f"{out}/chosen_budget").collect()[0]
    assert chosen["gap"] == min(r["gap"] for r in sweep if r["gap"] is not None)
    assert chosen["leaves"] == min(r["leaves"] for r in sweep if r["gap"] == chosen["gap"])


def test_tree_scoring_laws(spark, data_root, tree_run):
    out, scores = tree_run
    d = data_root / "sf0.001"
    ids = duck(d, "SELECT TX_ID FROM scoring_transactions").TX_ID
    assert set(r["TX_ID"] for r in scores) == set(ids)
    values = set(r["TX_FRAUD"] for r in scores)
    assert len(values) <= 15 and all(0.0 <= v <= 1.0 for v in values)
    for part in ("class_counts", "leaf_budget_sweep", "chosen_budget", "tree_nodes",
                 "scoring_profile", "scores"):
        assert (Path(out) / part).exists()
    header = next(p for p in (Path(out) / "scores").glob("part-*.csv")).read_text()
    assert header.splitlines()[0] == "TX_ID,TX_FRAUD"
