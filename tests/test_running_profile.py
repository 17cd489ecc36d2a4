"""The profile to date equals one over all rows so far, and reads each file once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.plans import running_profile


@pytest.mark.parametrize("points", [2_000, 100])
def test_profiles_add_up_file_by_file(spark, data_root, fresh_dir, monkeypatch, points):
    monkeypatch.setattr(running_profile, "POINTS", points)
    source = spark.read.parquet(str(data_root / "sf0.001" / "card_transactions.parquet"))
    early = F.col("source_file") < "transactions_train_2023_07.csv"
    source.where(early).write.parquet(f"{fresh_dir}/card_transactions.parquet")
    before = {tuple(r) for r in running_profile.profile_training_to_date(spark, fresh_dir).collect()}
    source.where(~early).write.mode("append").parquet(f"{fresh_dir}/card_transactions.parquet")
    rows = running_profile.profile_training_to_date(spark, fresh_dir).collect()
    assert before < {tuple(r) for r in rows}
    data = source.toPandas()
    assert len(rows) == 4 * data.source_file.nunique()
    for r in rows:
        values = np.sort(data[data.source_file <= r.source_file][r.column_name].dropna().to_numpy(float))
        n = len(values)
        assert (r.n, r.min, r.max) == (n, values[0], values[-1])
        assert r.mean == pytest.approx(values.mean()) and r.std == pytest.approx(values.std(ddof=1))
        for q, found in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            first, last = np.searchsorted(values, found), np.searchsorted(values, found, "right") - 1
            assert first <= last
            assert first - 0.01 * n <= q * (n - 1) <= last + 0.01 * n
