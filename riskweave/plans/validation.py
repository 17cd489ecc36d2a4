"""Cross-validation splits and the metrics of the fixed amount rule.

Folds are computed by :mod:`riskweave.operators.folds` on distinct rows with
copy counts; per-fold training figures are derived as "all rows minus the
held-out fold", so no fold's training part is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave import schemas
from riskweave.functions.columns import accuracy_pct, confusion_aggs, hard_label_auc
from riskweave.operators import folds as folding
from riskweave.operators.profile import labelled
from riskweave.sources import tables

K_STRATIFIED = 5
K_RANDOM = 2
RANDOM_SEED = 1
AMOUNT_THRESHOLD = 95000.0


def amount_rule(amount: str = "TX_AMOUNT", threshold: float = AMOUNT_THRESHOLD) -> Column:
    """1 when the amount is above the threshold, else 0 (a null amount gives 0)."""
    return F.coalesce(F.col(amount) > F.lit(threshold), F.lit(False)).cast("int")


def _labelled_keys(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    tx = labelled(tables.card_transactions(spark, data_dir))
    return folding.collapse_copies(tx, [schemas.ID, schemas.LABEL, *extra])


def stratified_training_folds(spark: SparkSession, data_dir: str, extra=(),
                              k: int = K_STRATIFIED) -> DataFrame:
    """Distinct labelled rows with their stratified fold and copy count ``w``."""
    keys = _labelled_keys(spark, data_dir, extra)
    return folding.stratified_folds(keys, schemas.LABEL, [schemas.ID], k=k, weight="w")


def stratified_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled row's fold among five unshuffled stratified folds."""
    f = stratified_training_folds(spark, data_dir)
    return folding.explode_weights(f.select(schemas.ID, schemas.LABEL, "fold", "w"))


def stratified_fold_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stratified fold and label."""
    f = stratified_training_folds(spark, data_dir)
    return f.groupBy("fold", schemas.LABEL).agg(F.sum("w").cast("long").alias("n"))


def cv_partition_counts(spark: SparkSession, data_dir: str,
                        k: int = K_STRATIFIED) -> DataFrame:
    """Rows and frauds of the training part and the held-out part of every fold."""
    f = stratified_training_folds(spark, data_dir, k=k)
    valid = f.groupBy("fold").agg(
        F.sum("w").alias("v_rows"),
        F.sum(F.when(F.col(schemas.LABEL) == 1, F.col("w")).otherwise(0)).alias("v_fraud"))
    whole = Window.partitionBy()
    every = valid.withColumns({"t_rows": F.sum("v_rows").over(whole),
                               "t_fraud": F.sum("v_fraud").over(whole)})
    roles = F.explode(F.array(
        F.struct(F.lit("train").alias("role"), (F.col("t_rows") - F.col("v_rows")).alias("n_rows"),
                 (F.col("t_fraud") - F.col("v_fraud")).alias("n_fraud")),
        F.struct(F.lit("valid").alias("role"), F.col("v_rows").alias("n_rows"),
                 F.col("v_fraud").alias("n_fraud"))))
    return every.select("fold", roles.alias("_r")).select(
        "fold", "_r.role", F.col("_r.n_rows").cast("long").alias("n_rows"),
        F.col("_r.n_fraud").cast("long").alias("n_fraud"))


def random_fold_assignment(spark: SparkSession, data_dir: str, k: int = K_RANDOM,
                           seed: int = RANDOM_SEED) -> DataFrame:
    """Seeded random two-fold split of each training file's labelled rows."""
    tx = labelled(tables.card_transactions(spark, data_dir))
    keys = folding.collapse_copies(tx, [schemas.SOURCE_FILE, schemas.ID])
    f = folding.random_folds(keys, [schemas.SOURCE_FILE], [schemas.ID], k=k, seed=seed, weight="w")
    return folding.explode_weights(f.select(schemas.ID, schemas.SOURCE_FILE, "fold", "w"))


def _metric_row(df: DataFrame, by=()) -> DataFrame:
    counts = df.groupBy(*by).agg(*confusion_aggs(schemas.LABEL, "_pred"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(*by, "tp", "fp", "tn", "fn",
                         accuracy_pct(tp, fp, tn, fn).alias("accuracy"),
                         hard_label_auc(tp, fp, tn, fn).alias("hard_label_auc"))


def amount_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy and hard-label AUC of the amount rule."""
    tx = labelled(tables.card_transactions(spark, data_dir)).withColumn("_pred", amount_rule())
    return _metric_row(tx)


def amount_rule_metrics_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amount rule's metrics for each training file."""
    tx = labelled(tables.card_transactions(spark, data_dir)).withColumn("_pred", amount_rule())
    return _metric_row(tx, by=[schemas.SOURCE_FILE])


def amount_rule_cv_summary(spark: SparkSession, data_dir: str,
                           k: int = K_STRATIFIED) -> DataFrame:
    """Mean train and validation AUC of the amount rule over the stratified folds."""
    f = stratified_training_folds(spark, data_dir, extra=["TX_AMOUNT"], k=k)
    f = f.withColumn("_pred", amount_rule())
    y, p, w = F.col(schemas.LABEL), F.col("_pred"), F.col("w")

    def wsum(cond: Column) -> Column:
        return F.sum(F.when(cond, w).otherwise(0))

    per_fold = f.groupBy("fold").agg(
        wsum((y == 1) & (p == 1)).alias("tp"), wsum((y == 0) & (p == 1)).alias("fp"),
        wsum((y == 0) & (p == 0)).alias("tn"), wsum((y == 1) & (p == 0)).alias("fn"))
    whole = Window.partitionBy()
    both = per_fold.withColumns({f"all_{c}": F.sum(c).over(whole)
                                 for c in ("tp", "fp", "tn", "fn")})
    cnt = {c: F.col(c) for c in ("tp", "fp", "tn", "fn")}
    rest = {c: F.col(f"all_{c}") - F.col(c) for c in ("tp", "fp", "tn", "fn")}
    scored = both.select(
        hard_label_auc(rest["tp"], rest["fp"], rest["tn"], rest["fn"]).alias("train_auc"),
        hard_label_auc(cnt["tp"], cnt["fp"], cnt["tn"], cnt["fn"]).alias("valid_auc"))
    return scored.agg(F.avg("train_auc").alias("mean_train_auc"),
                      F.avg("valid_auc").alias("mean_valid_auc")) \
        .withColumn("gap", F.col("mean_train_auc") - F.col("mean_valid_auc")) \
        .withColumn("n_folds", F.lit(k).cast("int"))
