"""Prepare a training corpus: five filters and transforms over ``documents``.

Each stage reads what the stage before it kept and returns the table that the
next one reads.  A stage that rejects documents removes their rows; the other
columns pass through unchanged.  A stage reads further tables from ``sf_dir``.

Defined results for odd input: a row without text passes every filter and ends
with no tokens; rows that repeat an id share that id's verdict; an empty table
stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import byte_bpe, decontaminate, ngram_join, perplexity, personal_data
from riskweave.llm.tables import read_table, store

#: Near duplicates share this many percent of their runs of so many words.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``rejected``.

    The list grows with the corpus, so the join merges at every size.
    """
    gone = store(rejected.select("doc_id"), "rejected").hint("merge")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove texts that a model of trusted text finds too surprising."""
    judged = perplexity.classify(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, judged.where(~F.col("kept")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = ngram_join.group_similar(docs, NEAR_WORDS, NEAR_PERCENT)
    return _without(docs, groups.where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a passage of a benchmark item."""
    found = decontaminate.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return personal_data.mask_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    vocabulary = byte_bpe.vocabulary_file()
    done = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)
    return done.withColumn("decoded", F.col("decoded").cast("string"))


STAGES = [
    ("quality classifier", keep_fluent),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
