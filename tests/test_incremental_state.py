"""Training file by file notices what has changed since the last run."""

from riskweave.functions.columns import parse_local_timestamp
from riskweave.operators.profile import describe_numeric


def _folder(spark, source: str, target: str, change) -> str:
    for name in ("card_transactions", "cardholders", "merchants", "terminals"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        (change(table) if name == "card_transactions" else table).write.parquet(
            f"{target}/{name}.parquet")
    return target


def test_impossible_times_and_empty_tables(spark):
    texts = ["2023-01-02 10:59:59", "2023-01-02 10:59:60", "2023-01-02 10:59:59\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is None for r in rows.select(parse_local_timestamp("t")).collect()] == [False, True, True]
    none = spark.createDataFrame([], "a double, b double")
    for exact in (True, False):
        found = describe_numeric(none, ["a", "b"], exact=exact).orderBy("position").collect()
        assert [(r.column_name, r.n, r.max) for r in found] == [("a", 0, None), ("b", 0, None)]
