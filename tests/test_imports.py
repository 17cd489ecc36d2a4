"""CSV exports come back as the same typed rows, and other jobs read them."""

import pytest
from riskweave.plans import imports
from riskweave.sources import tables

ODD_NAMES = ['"Quoted", Ltd', "two\nlines\r\nmore", " spaced ", "None", "05", "a\\b", "ünï"]


def _write(path, columns, rows):
    quoted = lambda v: "" if v is None else '"' + str(v).replace('"', '""') + '"'
    path.write_text("\n".join([",".join(columns), *[",".join(map(quoted, r)) for r in rows]]) + "\n")


def test_a_folder_without_training_files_is_refused(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        imports.import_exports(spark, str(tmp_path), str(tmp_path / "tables"))


def test_rejected_numbers_become_null_and_are_listed(spark, tmp_path):
    exports = tmp_path / "exports"
    exports.mkdir()
    # Made up: numbers as people and spreadsheets write them.
    amounts = ["12,50", "1e3", "NA", "null", "NaN", None, "7d", ".5", "Infinity", "0x1F"]
    _write(exports / "transactions_train_1.csv", ["TX_ID", "TX_AMOUNT", "TX_FRAUD"],
           [(f"A{i}", text, "1.5" if i == 1 else i % 2) for i, text in enumerate(amounts)])
    got = imports.import_exports(spark, str(exports), str(tmp_path / "tables"))
    rows = {r.TX_ID: r for r in got.collect()}
    assert [rows[f"A{i}"].TX_AMOUNT for i in range(len(amounts))] == [
        None, 1000.0, None, None, None, None, None, 0.5, float("inf"), None]
    faults = imports.rejected_fields(spark, str(tmp_path / "tables")).collect()
    assert sorted(tuple(r)[1:] for r in faults) == [
        ("A0", "TX_AMOUNT", "12,50"), ("A1", "TX_FRAUD", "1.5"), ("A6", "TX_AMOUNT", "7d"),
        ("A9", "TX_AMOUNT", "0x1F")]
