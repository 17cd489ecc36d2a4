"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A floating value with NaN turned into null; other values unchanged."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def truncate_toward_zero(c: str | Column) -> Column:
    """Whole number by truncation toward zero (2.7 -> 2, -2.7 -> -2); null stays null.

    NaN and infinities have no whole value and become null instead of raising.
    """
    c = col(c).cast("double")
    finite = (~F.isnan(c)) & (F.abs(c) < F.lit(9.2e18))
    return F.when(finite, c.cast("long"))


_TS_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):([0-5]\d)\z"


def parse_local_timestamp(c: str | Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SS`` as a zone-free timestamp.

    Null, empty, malformed or impossible text (such as month 13 or second 60) gives null,
    never an error; the session time zone plays no part.
    """
    c = col(c)
    ok = c.rlike(_TS_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(c, _TS_PATTERN, i).cast("int")

    return F.when(ok, F.try_make_timestamp_ntz(
        part(1), part(2), part(3), part(4), part(5), part(6).cast("decimal(16,6)")))


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, _NUMERIC)


def numeric_columns(df: DataFrame, include_boolean: bool = False) -> list[str]:
    """Names of numeric (and optionally boolean) columns, in schema order."""
    out = []
    for field in df.schema.fields:
        if is_numeric_type(field.dataType) or (
                include_boolean and isinstance(field.dataType, T.BooleanType)):
            out.append(field.name)
    return out


def numeric_to_double(df: DataFrame) -> DataFrame:
    """Cast every numeric column to double, leaving text and timestamps alone."""
    return df.withColumns({c: F.col(c).cast("double") for c in numeric_columns(df)})


def numeric_truncate(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Truncate every numeric column toward zero into a whole number (long)."""
    return df.withColumns({c: truncate_toward_zero(c)
                           for c in numeric_columns(df) if c not in exclude})


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when the denominator is zero or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def confusion_aggs(label: str | Column, pred: str | Column, prefix: str = "") -> list[Column]:
    """Aggregates counting tp, fp, tn and fn for 0/1 label and prediction columns."""
    y, p = col(label), col(pred)
    return [
        F.count_if((y == 1) & (p == 1)).alias(f"{prefix}tp"),
        F.count_if((y == 0) & (p == 1)).alias(f"{prefix}fp"),
        F.count_if((y == 0) & (p == 0)).alias(f"{prefix}tn"),
        F.count_if((y == 1) & (p == 0)).alias(f"{prefix}fn"),
    ]


def hard_label_auc(tp: Column, fp: Column, tn: Column, fn: Column) -> Column:
    """ROC AUC of predicted classes: ``(TPR + TNR) / 2``; null if a class is absent."""
    tpr = safe_ratio(tp, tp + fn)
    tnr = safe_ratio(tn, tn + fp)
    return F.when(tpr.isNotNull() & tnr.isNotNull(), (tpr + tnr) / 2.0)


def accuracy_pct(tp: Column, fp: Column, tn: Column, fn: Column) -> Column:
    """Percentage of correct predictions, 0 to 100; null over no rows."""
    return safe_ratio((tp + tn) * 100.0, tp + fp + tn + fn)
