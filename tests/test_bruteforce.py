"""Whole jobs against short single-machine versions written from the definitions."""

import math

import numpy as np
import pytest
from compare import duck

from riskweave.plans import tree_jobs
from riskweave.plans.reference_sql import reference_sql
from riskweave.schemas import AMOUNTS, ENCODED_COLUMNS, TREE_FEATURES


def numpy_tree(X, y, max_leaves):
    """Best-first class-balanced tree; returns node rows (id, parent, feature, threshold, n0, n1)."""
    N0, N1 = float((y == 0).sum()), float((y == 1).sum())

    def cost(n0, n1):
        a, b = n0 / N0, n1 / N1
        s = a + b
        return np.where(s > 0, a * b / np.where(s > 0, s, 1), 0.0)

    def best(idx):
        n0, n1 = (y[idx] == 0).sum(), (y[idx] == 1).sum()
        if n0 == 0 or n1 == 0:
            return None
        top = None
        for f in range(X.shape[1]):
            x = X[idx, f]
            ok = ~np.isnan(x)
            xs, ys = x[ok], y[idx][ok]
            order = np.argsort(xs, kind="stable")
            xs, ys = xs[order], ys[order]
            vals = np.unique(xs)
            if len(vals) < 2:
                continue
            thr = (vals[:-1] + vals[1:]) / 2
            cut = np.searchsorted(xs, vals[:-1], side="right")
            c1 = np.concatenate([[0], np.cumsum(ys)])
            c0 = np.concatenate([[0], np.cumsum(1 - ys)])
            l0, l1 = c0[cut], c1[cut]
            gain = cost(n0, n1) - cost(l0, l1) - cost(n0 - l0, n1 - l1)
            for g, t in zip(np.round(gain, 12), thr):
                key = (g, -f, -t)
                if top is None or key > top[0]:
                    top = (key, f, t)
        return top

    nodes = {0: (None, np.arange(len(y)))}
    cand = {0: best(nodes[0][1])}
    splits = {}
    k = 0
    while len(cand) and k + 1 < max_leaves:
        options = [(v[0][0], -i, i) for i, v in cand.items() if v is not None]
        if not options:
            break
        _, _, leaf = max(options)
        _, f, t = cand.pop(leaf)
        k += 1
        idx = nodes[leaf][1]
        left = idx[X[idx, f] <= t]
        right = idx[~(X[idx, f] <= t)]
        splits[leaf] = (f, t)
        nodes[2 * k - 1] = (leaf, left)
        nodes[2 * k] = (leaf, right)
        cand[2 * k - 1] = best(left)
        cand[2 * k] = best(right)
    out = []
    for i, (parent, idx) in sorted(nodes.items()):
        f, t = splits.get(i, (None, None))
        out.append((i, parent, f, t, int((y[idx] == 0).sum()), int((y[idx] == 1).sum())))
    return out


def test_fifteen_leaf_tree_matches_numpy(spark, data_root):
    d = data_root / "sf0.001"
    rows = duck(d, reference_sql("select_tree_features"))
    rows = rows[rows.TX_FRAUD.notna()]
    X = rows[list(TREE_FEATURES)].astype(float).to_numpy()
    y = rows.TX_FRAUD.astype(int).to_numpy()
    want = numpy_tree(X, y, 15)
    got = sorted((r["node_id"], r["parent_id"], r["feature"], r["threshold"], r["n0"], r["n1"])
                 for r in tree_jobs.tree_fit_nodes(spark, str(d)).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        fname = TREE_FEATURES[w[2]] if w[2] is not None else None
        assert g[:3] == (w[0], w[1], fname)
        assert (g[3] is None and w[3] is None) or g[3] == pytest.approx(w[3])
        assert g[4:] == w[4:]


def plain_perceptron(rows, n_slots, rate, epochs):
    """The rule with every slot summed in order, zeros and all."""
    w = [0.0] * n_slots
    for _ in range(epochs):
        for x, label in rows:
            a = w[0]
            for i, v in enumerate(x):
                if v is not None:
                    a += w[i + 1] * v
            e = label - (1.0 if a >= 0.0 else 0.0)
            w[0] = w[0] + rate * e
            for i, v in enumerate(x):
                if v is not None:
                    w[i + 1] = w[i + 1] + rate * e * v
    return w


def numpy_folds(ids, y, k=5):
    """Stratified unshuffled folds in id order (classes by first appearance)."""
    order = np.argsort(ids, kind="stable")
    fold = np.empty(len(y), dtype=int)
    seen = []
    for i in order:
        if y[i] not in seen:
            seen.append(y[i])
    offset = 0
    for c in seen:
        members = [i for i in order if y[i] == c]
        m = len(members)
        sizes = [m // k + (1 if (f - offset) % k < m % k else 0) for f in range(k)]
        pos = 0
        for f, s in enumerate(sizes):
            for i in members[pos:pos + s]:
                fold[i] = f
            pos += s
        offset += m
    return fold


def predict_budget(nodes, X, N0, N1, budget):
    """Class of each row's leaf in the tree cut back to ``budget`` leaves."""
    by_id = {n[0]: n for n in nodes}
    children = {}
    for n in nodes:
        if n[1] is not None:
            children.setdefault(n[1], []).append(n[0])
    out = np.empty(len(X), dtype=int)
    for r in range(len(X)):
        i = 0
        while by_id[i][2] is not None and max(children[i]) // 2 <= budget - 1:
            f, t = by_id[i][2], by_id[i][3]
            left, right = sorted(children[i])
            i = left if X[r, f] <= t else right
        n0, n1 = by_id[i][4], by_id[i][5]
        a, b = n0 / N0, n1 / N1
        out[r] = 1 if a + b > 0 and b / (a + b) > 0.5 else 0
    return out


def hard_auc(y, p):
    tp = ((y == 1) & (p == 1)).sum(); fn = ((y == 1) & (p == 0)).sum()
    tn = ((y == 0) & (p == 0)).sum(); fp = ((y == 0) & (p == 1)).sum()
    if tp + fn == 0 or tn + fp == 0:
        return None
    return (tp / (tp + fn) + tn / (tn + fp)) / 2


def test_cv_sweep_matches_numpy(spark, data_root):
    d = data_root / "sf0.001"
    rows = duck(d, reference_sql("select_tree_features"))
    rows = rows[rows.TX_FRAUD.notna()].reset_index(drop=True)
    X = rows[list(TREE_FEATURES)].astype(float).to_numpy()
    y = rows.TX_FRAUD.astype(int).to_numpy()
    fold = numpy_folds(rows.TX_ID.to_numpy(), y)
    got = {(r["leaves"], r["fold"]): (r["train_auc"], r["valid_auc"])
           for r in tree_jobs.tree_cv_auc_by_fold(spark, str(d)).collect()}
    for m in range(5):
        tr = fold != m
        nodes = numpy_tree(X[tr], y[tr], 15)
        N0, N1 = float((y[tr] == 0).sum()), float((y[tr] == 1).sum())
        for budget in (2, 3, 5, 8, 15):
            p = predict_budget(nodes, X, N0, N1, budget)
            want = (hard_auc(y[tr], p[tr]), hard_auc(y[~tr], p[~tr]))
            assert got[(budget, m)] == pytest.approx(want), (m, budget)
