"""Report jobs over a folder of tables: counts, rates, profiles and audits.

Each job takes a session and the folder holding the Parquet tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave import schemas
from riskweave.functions.columns import parse_local_timestamp
from riskweave.operators import profile
from riskweave.operators.enrich import enrich, enrich_for_features
from riskweave.sources import tables


def _labelled_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.labelled(tables.card_transactions(spark, data_dir))


def enriched_training(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Labelled transactions left-joined to the three dimensions."""
    tx = _labelled_tx(spark, data_dir)
    dims = tables.dimensions(spark, data_dir)
    if columns is None:
        return enrich(tx, dims)
    fact_cols = [c for c in columns if c in tx.columns]
    return enrich_for_features(tx, dims, fact_cols, [c for c in columns if c not in tx.columns])


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fraud label; null labels are left out."""
    return profile.class_counts(tables.card_transactions(spark, data_dir)) \
        .select(schemas.LABEL, "n")


def class_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per export file and fraud label."""
    return profile.class_counts(tables.card_transactions(spark, data_dir),
                                by=[schemas.SOURCE_FILE]) \
        .select(schemas.SOURCE_FILE, schemas.LABEL, "n")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights N / (classes * class count) for a class-balanced fit."""
    return profile.balanced_weights(tables.card_transactions(spark, data_dir))


def fraud_rate_by_card_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per card brand exactly as sent (case and spaces kept)."""
    return profile.fraud_rate(tables.card_transactions(spark, data_dir), ["CARD_BRAND"])


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per hour of day of the parsed transaction time."""
    tx = tables.card_transactions(spark, data_dir)
    hour = F.hour(parse_local_timestamp("TX_TS")).cast("int").alias("hour")
    return profile.fraud_rate(tx, [hour])


def fraud_rate_by_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per merchant category code after the merchant join."""
    tx = _labelled_tx(spark, data_dir).select("MERCHANT_ID", schemas.LABEL)
    merchants = tables.read_table(spark, data_dir, "merchants").select("MERCHANT_ID", "MCC_CODE")
    joined = enrich(tx, {"merchants": merchants}, order=[("merchants", "MERCHANT_ID")])
    return profile.fraud_rate(joined, ["MCC_CODE"])


def top_fraud_merchants(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k merchants with most fraudulent transactions, with names and rates."""
    tx = tables.card_transactions(spark, data_dir)
    top = profile.top_by_fraud(tx, "MERCHANT_ID", k)
    names = tables.read_table(spark, data_dir, "merchants").select("MERCHANT_ID", "LEGAL_NAME")
    out = enrich(top, {"merchants": names}, order=[("merchants", "MERCHANT_ID")])
    return out.select("rank", "MERCHANT_ID", "LEGAL_NAME", "n_rows", "n_fraud", "fraud_rate")


def describe_scoring_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact numeric profile of the enriched scoring transactions."""
    tx = tables.scoring_transactions(spark, data_dir)
    enriched = enrich_for_features(tx, tables.dimensions(spark, data_dir),
                                   [c for c in schemas.SCORING_NUMERIC if c in tx.columns],
                                   [c for c in schemas.SCORING_NUMERIC if c not in tx.columns])
    out = profile.describe_numeric(enriched, schemas.SCORING_NUMERIC)
    return out.select("column_name", F.col("position").cast("int"), "n", "mean", "std", "min",
                      "p25", "p50", "p75", "max")


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric profile of the enriched scoring rows with approximate quartiles."""
    tx = tables.scoring_transactions(spark, data_dir)
    enriched = enrich_for_features(tx, tables.dimensions(spark, data_dir),
                                   [c for c in schemas.SCORING_NUMERIC if c in tx.columns],
                                   [c for c in schemas.SCORING_NUMERIC if c not in tx.columns])
    out = profile.describe_numeric(enriched, schemas.SCORING_NUMERIC, exact=False)
    return out.select("column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def describe_training_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of the amounts and the label of each training file."""
    tx = tables.card_transactions(spark, data_dir)
    cols = [*schemas.AMOUNTS, schemas.LABEL]
    out = profile.describe_numeric(tx, cols, by=[schemas.SOURCE_FILE])
    return out.select(schemas.SOURCE_FILE, "column_name", "n", "mean", "std", "min",
                      "p25", "p50", "p75", "max")


def enriched_feature_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per tree feature in the enriched labelled rows."""
    rows = enriched_training(spark, data_dir, [schemas.ID, *schemas.TREE_FEATURES])
    return profile.null_counts(rows, schemas.TREE_FEATURES)


def tree_feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values and split thresholds per tree feature."""
    rows = enriched_training(spark, data_dir, [schemas.ID, *schemas.TREE_FEATURES])
    return profile.cardinality(rows, schemas.TREE_FEATURES).drop("position")


def feature_quantile_bins(spark: SparkSession, data_dir: str, n_bins: int = 32) -> DataFrame:
    """Approximate quantile cut points per tree feature (31 cuts for 32 bins)."""
    rows = enriched_training(spark, data_dir, [schemas.ID, *schemas.TREE_FEATURES])
    return profile.quantile_cuts(rows, schemas.TREE_FEATURES, n_bins).drop("position")


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, repeated and conflicting keys of each dimension table."""
    parts = []
    for name, key in schemas.DIMENSIONS:
        audit = profile.key_audit(tables.read_table(spark, data_dir, name), key)
        parts.append(audit.select(F.lit(name).alias("dimension"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enrichment_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows matching no, one or several rows of each dimension, per fact table."""
    parts = []
    for fact_name in ("card_transactions", "scoring_transactions"):
        for dim_name, key in schemas.DIMENSIONS:
            fact = tables.read_table(spark, data_dir, fact_name).select(key)
            dim = tables.read_table(spark, data_dir, dim_name).select(key)
            rep = profile.match_report(fact, dim, key)
            parts.append(rep.select(F.lit(fact_name).alias("fact_table"),
                                    F.lit(dim_name).alias("dimension"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def training_file_inventory(spark: SparkSession, data_dir: str,
                            prefix: str = schemas.TRAIN_FILE_PREFIX) -> DataFrame:
    """Training files selected by name prefix with row and label counts, in order."""
    return profile.file_inventory(tables.card_transactions(spark, data_dir), prefix)
