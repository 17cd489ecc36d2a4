"""Whole jobs on the smallest tables: resumable training, streams, CV bookkeeping."""

from pathlib import Path

import numpy as np
import pytest
from riskweave.plans import reports, tree_jobs
from riskweave.streaming import jobs as streaming


def test_stream_counts_equal_batch_counts_and_survive_restart(spark, data_root, fresh_dir):
    d = str(data_root / "sf0.001")
    batch = sorted(tuple(r) for r in reports.class_counts_by_file(spark, d).collect())
    first = sorted(tuple(r) for r in streaming.stream_class_counts_by_file(spark, d, fresh_dir).collect())
    again = sorted(tuple(r) for r in streaming.stream_class_counts_by_file(spark, d, fresh_dir).collect())
    assert first == batch and again == batch


def test_stream_enrichment_restart_repeats_nothing(spark, data_root, fresh_dir):
    d = str(data_root / "sf0.001")
    n1 = streaming.stream_enrich_transactions(spark, d, fresh_dir).count()
    n2 = streaming.stream_enrich_transactions(spark, d, fresh_dir).count()
    assert n1 == n2 == reports.enriched_training(spark, d, None).count() + \
        spark.read.parquet(f"{d}/card_transactions.parquet").where("TX_FRAUD IS NULL").count()


def test_feature_importance_shares_add_up(spark, data_root):
    rows = tree_jobs.tree_feature_importance(spark, str(data_root / "sf0.001"), max_leaves=4).collect()
    assert [r["position"] for r in rows] == list(range(13))
    assert sum(r["n_splits"] for r in rows) == 3
    assert sum(r["gain_share"] for r in rows) == pytest.approx(1.0)


def test_stream_incremental_perceptron_saves_and_skips_done_batches(spark, data_root, fresh_dir):
    d = str(data_root / "sf0.001")
    first = streaming.stream_incremental_perceptron(spark, d, fresh_dir, epochs=3).collect()
    again = streaming.stream_incremental_perceptron(spark, d, fresh_dir, epochs=3).collect()
    assert first == again
    assert first[0]["feature"] == "bias" and all(np.isfinite(r["weight"]) for r in first)
    snaps = spark.read.parquet(f"{fresh_dir}/snapshots").select("batch").distinct().count()
    assert snaps == 1


def test_warm_start_matches_by_name():
    saved = [(0, "bias", -1.0), (1, "TX_AMOUNT", 0.5), (2, "CARD_BRAND_Gone", 9.0)]
    assert streaming.warm_start(saved, ["bias", "TX_AMOUNT", "CARD_BRAND_Visa"]) == [-1.0, 0.5, 0.0]


def test_no_usable_snapshot_means_zero_weights(spark, fresh_dir):
    from riskweave import schemas
    from riskweave.plans import saved_weights

    # made-up tables for the test: one broken snapshot (a NaN weight) and two scoring rows
    import datetime as dt
    snap = [("old/output.csv", dt.datetime(2024, 1, 1), 0, "bias", float("nan")),
            ("old/output.csv", dt.datetime(2024, 1, 1), 1, "TX_AMOUNT", 0.5)]
    spark.createDataFrame(snap, schemas.SAVED_WEIGHTS).write.parquet(f"{fresh_dir}/saved_weights.parquet")
    scoring = [tuple([f"ID{i}", None, 1, None, 2] + [None] * 12) for i in range(2)]
    spark.createDataFrame(scoring, schemas.SCORING_TRANSACTIONS) \
        .write.parquet(f"{fresh_dir}/scoring_transactions.parquet")
    assert saved_weights.load_saved_weights(spark, fresh_dir).count() == 0
    rows = saved_weights.perceptron_predict_saved(spark, fresh_dir).collect()
    assert [(r["activation"], r["prediction"]) for r in rows] == [(0.0, 1), (0.0, 1)]
