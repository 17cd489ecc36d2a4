"""Readers and writers: declared-schema CSV, files picked by prefix, score and weight files."""

from pathlib import Path
from pyspark.sql import types as T

from riskweave import schemas
from riskweave.sources import tables

HEADER = ",".join(schemas.CARD_TRANSACTIONS.fieldNames()[:-1])


def _csv(path: Path, rows: list[str]) -> None:
    path.write_text("\n".join([HEADER, *rows]) + "\n")


# made-up transactions for the test; the second file has an empty amount and label
ROW_A = "AAAA000000000001,2023-01-01 00:00:01,1,,3,01/25,Visa,Purchase,Settled,,EUR,NL,False,PIN,10.5,10.5,0.0,0"
ROW_B = "AAAA000000000002,2023-02-01T00:00:02,1,2,3,01/25,visa,Refund,Settled,,EUR,NL,True,PIN,,-4.0,0.0,"


def test_declared_schema_csv_keeps_types_and_empty_fields(spark, fresh_dir):
    p = Path(fresh_dir) / "t.csv"
    _csv(p, [ROW_A, ROW_B])
    schema = T.StructType(schemas.SCORING_TRANSACTIONS.fields
                          + [T.StructField("TX_FRAUD", T.IntegerType())])
    df = tables.read_csv(spark, str(p), schema=schema)
    assert dict(df.dtypes)["TX_AMOUNT"] == "double" and dict(df.dtypes)["CUSTOMER_ID"] == "bigint"
    rows = sorted(df.collect(), key=lambda r: r["TX_ID"])
    assert rows[0]["TERMINAL_ID"] is None and rows[1]["TX_AMOUNT"] is None
    assert rows[1]["TX_FRAUD"] is None and rows[0]["TX_FRAUD"] == 0


def test_prefix_scan_reads_matching_files_and_names_them(spark, fresh_dir):
    d = Path(fresh_dir)
    _csv(d / "transactions_train_2023_01.csv", [ROW_A])
    _csv(d / "transactions_train_2023_02.csv", [ROW_B])
    _csv(d / "transactions_test.csv", [ROW_A])
    df = tables.read_prefixed_csv(spark, str(d), "transactions_train", schemas.CARD_TRANSACTIONS)
    got = sorted((r["TX_ID"], r["source_file"]) for r in df.collect())
    assert got == [("AAAA000000000001", "transactions_train_2023_01.csv"),
                   ("AAAA000000000002", "transactions_train_2023_02.csv")]
    assert df.columns == schemas.CARD_TRANSACTIONS.fieldNames()
