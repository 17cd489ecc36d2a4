"""Readers for the transaction, dimension and weight tables.

Tables are Parquet files (``<folder>/<name>.parquet``) or headed CSV files.
Both are read with the declared schemas in :mod:`riskweave.schemas`, so a
file's content never changes the column types; column pruning and filters are
pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table with its declared schema."""
    schema = schema or schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False, null_value: str | None = None) -> DataFrame:
    """Read headed CSV, with a declared schema or, on request, inferred types.

    Empty fields are missing values; ``null_value`` adds one more token that
    reads as missing.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_prefixed_csv(spark: SparkSession, folder: str, prefix: str,
                      schema: T.StructType, file_column: str = schemas.SOURCE_FILE) -> DataFrame:
    """Read every CSV file in ``folder`` whose name starts with ``prefix``.

    The files become one DataFrame; each row keeps the name of the file it
    came from in ``file_column``, so per-file jobs can group on it.  The
    prefix is applied by the file listing, so other files are never opened.
    """
    data_schema = T.StructType([f for f in schema.fields if f.name != file_column])
    df = (spark.read.option("header", True).option("pathGlobFilter", f"{prefix}*")
          .schema(data_schema).csv(folder))
    return df.withColumn(file_column, F.col("_metadata.file_name"))


def card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def scoring_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_transactions")


def dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three dimension tables keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name, _ in schemas.DIMENSIONS}


def saved_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_weights")
