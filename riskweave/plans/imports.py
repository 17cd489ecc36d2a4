"""Import headed CSV exports as typed tables that every other job reads.

An export folder holds the training files, one test file and three dimension
files.  Columns are found by their header, file by file, so their order may
differ.  Text stays as it is, line breaks within quotes included; only empty
text is missing.  In a number column, the tokens of :data:`MISSING` are missing
too, and any other text that is no number of the column's type is rejected: the
field becomes null, its row stays, and the text is kept in a table of its own.

Since a quoted line break can't be told from the end of a row without reading
from the start, one task reads one file; large exports come in several.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave import schemas
from riskweave.session import names_in
from riskweave.sources import tables

#: The export file of each table that has just one.
TEST_FILE = "transactions_test.csv"
FILES = {
    "scoring_transactions": TEST_FILE,
    "cardholders": "customers.csv",
    "merchants": "merchants.csv",
    "terminals": "terminals.csv",
}


#: Text that stands for a missing number.
MISSING = ("NA", "NaN", "null")
_NUMBER = r"\A\s*[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?|Infinity)\s*\z"
#: Name of the table of rejected fields.
REJECTS = "rejected_fields"


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """One headed CSV export with all its fields as text."""
    return spark.read.options(header=True, escape='"', multiLine=True).csv(path)


def _field(raw: DataFrame, field: T.StructField) -> tuple[Column, Column]:
    """A field's typed value, and its text if that is rejected."""
    if field.name not in raw.columns:
        return F.lit(None).cast(field.dataType), F.lit(None).cast("string")
    text = F.nullif(F.col(f"`{field.name}`"), F.lit(""))
    if not isinstance(field.dataType, T.NumericType):
        return text.cast(field.dataType), F.lit(None).cast("string")
    value = F.when(text.rlike(_NUMBER), text.try_cast(field.dataType))
    return value, F.when(value.isNull() & ~text.isin(*MISSING), text)


def typed(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of an export with the columns and types of ``schema``; absent columns are null."""
    return raw.select(*[_field(raw, f)[0].alias(f.name) for f in schema])


def rejected(raw: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """One row per rejected field of the export ``name``; TX_ID is null where it has none."""
    fields = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                _field(raw, f)[1].alias("rejected_text")) for f in schema])
    key = F.col(schemas.ID) if schemas.ID in raw.columns else F.lit(None).cast("string")
    return raw.select(F.lit(name).alias(schemas.SOURCE_FILE), key.alias(schemas.ID),
                      F.inline(fields)).where("rejected_text IS NOT NULL")


def import_exports(spark: SparkSession, exports: str, data_dir: str,
                   prefix: str = schemas.TRAIN_FILE_PREFIX) -> DataFrame:
    """Write every export as a table of ``data_dir``; return all imported transactions.

    ``data_dir`` is new or lacks these tables: nothing is overwritten.  Test
    rows have no label, and each row names the file it came from.  Files other
    than the training files may be absent.  Rejected fields are written as the
    table :data:`REJECTS`.
    """
    names = names_in(spark, exports)
    training = [name for name in names if name.startswith(prefix)]
    if not training:
        raise FileNotFoundError(f"{exports} has no file whose name starts with {prefix}")
    sources = {"card_transactions": training} | {
        table: [name] for table, name in FILES.items() if name in names}
    faults = []
    for table, files in sources.items():
        schema = schemas.TABLE_SCHEMAS[table]
        parts = []
        for name in files:
            raw = read_raw(spark, f"{exports}/{name}")
            rows = typed(raw, schema)
            parts.append(rows.withColumn(schemas.SOURCE_FILE, F.lit(name))
                         if table == "card_transactions" else rows)
            faults.append(rejected(raw, schema, name))
        reduce(DataFrame.unionByName, parts).write.parquet(tables.table_path(data_dir, table))
    reduce(DataFrame.unionByName, faults).write.parquet(tables.table_path(data_dir, REJECTS))
    imported = tables.card_transactions(spark, data_dir)
    if "scoring_transactions" not in sources:
        return imported
    test = tables.scoring_transactions(spark, data_dir).withColumn(
        schemas.SOURCE_FILE, F.lit(TEST_FILE))
    return imported.unionByName(test, allowMissingColumns=True)


def rejected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields that an import into ``data_dir`` rejected: file, TX_ID, column and text."""
    return spark.read.parquet(tables.table_path(data_dir, REJECTS))
