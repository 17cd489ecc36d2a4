"""Readers for the text tables and small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.session import store

__all__ = ["SPACE", "id_and_text", "read_table", "store", "text_of", "words_of"]

#: White space that separates words, as a regular-expression character class.
SPACE = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_of(docs: DataFrame, text: str = "text") -> Column:
    """The text column as a string, with null read as the empty text."""
    return F.coalesce(docs[text].cast("string"), F.lit(""))


def id_and_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text``: other columns, whatever their names, can't clash."""
    return docs.select(docs[key].alias("doc_id"), text_of(docs, text).alias("text"))


def words_of(text: Column) -> Column:
    """Array of the maximal runs of characters other than white space."""
    return F.array_remove(F.split(text, f"{SPACE}+"), "")
