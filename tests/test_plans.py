"""Physical plans: pruning reaches the scan, scoring needs no shuffle or Python."""

from pyspark.sql import functions as F
from riskweave.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    d = str(data_root / "sf0.001")
    df = tables.card_transactions(spark, d).where(F.col("TX_FRAUD") == 1).select("TX_ID")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(TX_FRAUD), EqualTo(TX_FRAUD,1)]" in plan
    assert "ReadSchema: struct<TX_ID:string,TX_FRAUD:int>" in plan
