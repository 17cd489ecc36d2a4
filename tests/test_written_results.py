"""Results can be stored, tables may be folders, and stopped jobs go on."""

import pytest

from riskweave.plans import tree_jobs

STORED = ["perceptron_prepare", "one_hot_sparse", "load_training_transactions",
          "describe_scoring_numeric", "load_saved_weights", "feature_quantile_bins"]


def test_equal_gaps_keep_the_smaller_budget(spark):
    rows = [(leaves, fold, auc, 0.5) for leaves in (2, 3)
            for fold, auc in enumerate((0.1, 0.7, 0.2, 0.6, 0.3))]
    scores = spark.createDataFrame(rows[::-1], "leaves int, fold int, train_auc double, valid_auc double")
    sweep = tree_jobs.sweep_from_folds(scores.repartition(4)).collect()
    assert tree_jobs.choose_budget(sweep)[0] == 2
    assert sweep[0].gap == sweep[1].gap


def test_null_keys_are_spread_over_the_shuffle(spark):
    from riskweave.operators.enrich import left_join_dimension
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = spark.createDataFrame([(1, None), (2, 7)], "id long, k long")
        dim = spark.createDataFrame([(7, "x"), (None, "y")], "k long, v string")
        joined = left_join_dimension(fact, dim, "k")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "__salt" in plan.split("hashpartitioning(")[1].split(")")[0]
        assert sorted(map(tuple, joined.select("id", "v").collect())) == [(1, None), (2, "x")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
