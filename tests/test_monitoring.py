"""Models judged on the newest file: counts add up and a single file gives nothing."""

import pytest
from riskweave.plans import tree_jobs


def test_training_features_are_joined_without_the_id(spark, data_root):
    rows = tree_jobs.enriched_tree_rows(spark, str(data_root / "sf0.001"), with_id=False)
    assert "TX_ID" not in rows._jdf.queryExecution().executedPlan().toString()
