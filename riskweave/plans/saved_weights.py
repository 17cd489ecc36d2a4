"""Jobs over saved perceptron weights: checking, loading and scoring with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave import schemas
from riskweave.functions.columns import accuracy_pct, confusion_aggs, hard_label_auc
from riskweave.operators import weights as wt
from riskweave.operators.profile import labelled
from riskweave.sources import tables


def weights_snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects of every saved snapshot and whether it may seed training or scoring."""
    return wt.validate_snapshots(tables.saved_weights(spark, data_dir))


def load_saved_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest usable snapshot as a named weight table (empty if none is usable)."""
    return wt.latest_usable(tables.saved_weights(spark, data_dir))


def latest_weights(spark: SparkSession, data_dir: str) -> list[tuple[int, str, float]]:
    return wt.collect_weights(load_saved_weights(spark, data_dir))


def perceptron_predict_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation and 0/1 prediction of every scoring row under the saved weights."""
    w = latest_weights(spark, data_dir)
    return wt.score(tables.scoring_transactions(spark, data_dir), w)


def saved_weights_accuracy_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and hard-label AUC of the saved weights on each training file."""
    w = latest_weights(spark, data_dir)
    tx = labelled(tables.card_transactions(spark, data_dir))
    scored = wt.score(tx, w, keep=[schemas.SOURCE_FILE, schemas.LABEL])
    counts = scored.groupBy(schemas.SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("n_rows"), *confusion_aggs(schemas.LABEL, "prediction"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(schemas.SOURCE_FILE, "n_rows",
                         accuracy_pct(tp, fp, tn, fn).alias("accuracy"),
                         hard_label_auc(tp, fp, tn, fn).alias("hard_label_auc"))
