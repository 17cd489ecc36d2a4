"""Feature preparation jobs: loading, enrichment, selection, casts and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave import schemas
from riskweave.functions.columns import (nan_to_null, parse_local_timestamp,
                                         truncate_toward_zero)
from riskweave.operators import encode
from riskweave.operators.enrich import enrich, enrich_for_features
from riskweave.sources import tables


def load_training_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled transactions read with the declared schema, TX_TS parsed to a timestamp."""
    tx = tables.card_transactions(spark, data_dir)
    return tx.withColumn("TX_TS", parse_local_timestamp("TX_TS"))


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled transaction with its card holder, merchant and terminal columns."""
    return enrich(tables.card_transactions(spark, data_dir), tables.dimensions(spark, data_dir))


def enrich_scoring_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring transaction with its card holder, merchant and terminal columns."""
    return enrich(tables.scoring_transactions(spark, data_dir), tables.dimensions(spark, data_dir))


def tree_features(fact: DataFrame, dims: dict[str, DataFrame], keep_label: bool) -> DataFrame:
    """Id, the thirteen tree features in their order and (optionally) the label."""
    fact_cols = [schemas.ID, *[c for c in schemas.TREE_FEATURES if c in fact.columns]]
    if keep_label:
        fact_cols.append(schemas.LABEL)
    dim_feats = [c for c in schemas.TREE_FEATURES if c not in fact.columns]
    out = enrich_for_features(fact, dims, fact_cols, dim_feats)
    tail = [schemas.LABEL] if keep_label else []
    return out.select(schemas.ID, *schemas.TREE_FEATURES, *tail)


def select_tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched labelled rows: id, thirteen tree features, label (null labels kept)."""
    return tree_features(tables.card_transactions(spark, data_dir),
                         tables.dimensions(spark, data_dir), keep_label=True)


def tree_features_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched scoring rows: id and the thirteen tree features."""
    return tree_features(tables.scoring_transactions(spark, data_dir),
                         tables.dimensions(spark, data_dir), keep_label=False)


def perceptron_columns(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Enriched rows reduced to id, source file and the fourteen perceptron columns."""
    wanted = [schemas.ID, schemas.SOURCE_FILE, *schemas.PERCEPTRON_COLUMNS]
    fact_cols = [c for c in wanted if c in fact.columns]
    out = enrich_for_features(fact, dims, fact_cols, [])
    return out.select(*wanted)


def select_perceptron_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched labelled rows with id, source file and the fourteen perceptron columns."""
    return perceptron_columns(tables.card_transactions(spark, data_dir),
                              tables.dimensions(spark, data_dir))


def truncate_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three amounts of every labelled row truncated toward zero."""
    tx = tables.card_transactions(spark, data_dir)
    return tx.select(schemas.ID, schemas.LABEL,
                     *[truncate_toward_zero(a).alias(a) for a in schemas.AMOUNTS])


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of the four encoded columns over all labelled transactions."""
    vocab = encode.vocabulary(tables.card_transactions(spark, data_dir))
    return vocab.drop("_col_pos")


def one_hot_vocabulary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of the four encoded columns, separately for each training file."""
    vocab = encode.vocabulary(tables.card_transactions(spark, data_dir), by=[schemas.SOURCE_FILE])
    return vocab.drop("_col_pos")


def fitted_training_indicators(spark: SparkSession, data_dir: str) -> list[encode.Indicator]:
    return encode.fitted_indicators(encode.vocabulary(tables.card_transactions(spark, data_dir)))


def perceptron_feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered weight slots: bias, three amounts, then the kept indicators."""
    slots = encode.perceptron_slots(fitted_training_indicators(spark, data_dir))
    return spark.createDataFrame([(s.position, s.feature, s.source_column) for s in slots],
                                 "position int, feature string, source_column string")


def one_hot_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row's indicators that equal one, by name, in feature order."""
    inds = fitted_training_indicators(spark, data_dir)
    tx = tables.card_transactions(spark, data_dir)
    return tx.select(schemas.ID, encode.sparse_indicators(inds).alias("indicators"))


def prepare_perceptron_table(fact: DataFrame, dims: dict[str, DataFrame],
                             indicators: list[encode.Indicator]) -> DataFrame:
    """Enrich, keep the perceptron columns, one-hot encode, parse TX_TS, truncate numbers.

    ``indicators`` holds 0 or 1 for every kept indicator, in the order of the
    feature list: category names that differ only in case could not be column
    names side by side.  Text columns that are not encoded stay as text; the
    label is kept last and is never encoded.
    """
    cols = perceptron_columns(fact, dims)
    text = [c for c in schemas.PERCEPTRON_COLUMNS
            if c not in (schemas.LABEL, "TX_TS", *schemas.AMOUNTS, *schemas.ENCODED_COLUMNS)]
    return cols.select(
        schemas.ID, schemas.SOURCE_FILE,
        parse_local_timestamp("TX_TS").alias("TX_TS"),
        *[truncate_toward_zero(a).alias(a) for a in schemas.AMOUNTS],
        *text,
        F.array(*encode.indicator_columns(indicators)).alias("indicators"),
        schemas.LABEL,
    )


def perceptron_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared perceptron table over all labelled transactions."""
    return prepare_perceptron_table(tables.card_transactions(spark, data_dir),
                                    tables.dimensions(spark, data_dir),
                                    fitted_training_indicators(spark, data_dir))


def unseen_scoring_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded-column values in the scoring rows that training never saw."""
    return encode.unseen_categories(tables.card_transactions(spark, data_dir),
                                    tables.scoring_transactions(spark, data_dir))


def one_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot numbers of each transaction's card holder, terminal and merchant."""
    return encode.id_slots(tables.card_transactions(spark, data_dir), schemas.ID,
                           ["CUSTOMER_ID", "TERMINAL_ID", "MERCHANT_ID"])


#: Windows of past activity: name and length in seconds.
ACTIVITY_WINDOWS = {"1d": 86_400, "7d": 7 * 86_400, "30d": 30 * 86_400}


def card_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how much each transaction's card holder paid shortly before it.

    Only earlier transactions count, so the features hold when the transaction
    is scored.  A transaction without a time has none and counts for no other.
    """
    def facts(name: str) -> DataFrame:
        rows = tables.read_table(spark, data_dir, name).dropDuplicates([schemas.ID])
        seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"),
                                   parse_local_timestamp("TX_TS"))
        return rows.select(F.lit(name).alias("fact_table"), schemas.ID, "CUSTOMER_ID",
                           seconds.alias("at"),
                           nan_to_null("TX_AMOUNT").cast("decimal(28,6)").alias("amount"))

    every = facts("card_transactions").unionByName(facts("scoring_transactions"))
    past = Window.partitionBy("CUSTOMER_ID").orderBy("at")
    columns = {}
    for name, seconds in ACTIVITY_WINDOWS.items():
        recent = past.rangeBetween(-seconds, -1)
        columns[f"n_{name}"] = F.count("*").over(recent)
        columns[f"amount_{name}"] = F.round(F.coalesce(
            F.sum("amount").over(recent), F.lit(0)), 2).cast("double")
    last = F.max("at").over(past.rangeBetween(Window.unboundedPreceding, -1))
    columns["seconds_since_last"] = F.col("at") - last
    timed = every.where("at IS NOT NULL").withColumns(columns)
    untimed = every.where("at IS NULL")
    return timed.unionByName(untimed, allowMissingColumns=True).select(
        "fact_table", schemas.ID, *columns)
