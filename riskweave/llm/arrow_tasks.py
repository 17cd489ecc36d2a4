"""Run Python functions over Arrow batches of texts, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from riskweave.session import ship_package

#: A slice holds at most this many rows, and stops growing once it holds this
#: many bytes of text.
SLICE_ROWS, SLICE_BYTES = 512, 4_000_000

#: Columns of equal length, by name: lists, NumPy or Arrow arrays.
Rows = dict[str, object]


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` so that one slice's texts stay near :data:`SLICE_BYTES`."""
    sizes = pc.binary_length(batch.column(text)).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        held += size or 0
        if held >= SLICE_BYTES or i - start + 1 >= SLICE_ROWS:
            yield batch.slice(start, i - start + 1)
            start, held = i + 1, 0
    if start < len(sizes):
        yield batch.slice(start)


def arrow_schema_of(schema: str) -> pa.Schema:
    return to_arrow_schema(T._parse_datatype_string(schema))


def to_batch(rows: Rows, schema: pa.Schema) -> pa.RecordBatch:
    def column(values, kind: pa.DataType) -> pa.Array:
        return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)

    return pa.RecordBatch.from_arrays([column(rows[f.name], f.type) for f in schema],
                                      schema=schema)


def map_partitions(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[Rows]],
                   schema: str, text: str = "text") -> DataFrame:
    """Let ``task`` read each partition's slices and yield rows of ``schema``.

    ``text`` is passed as UTF-8 bytes, null as empty.
    """
    ship_package(df.sparkSession)
    out = arrow_schema_of(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in task(part for batch in batches for part in slices(batch, text)):
            yield to_batch(rows, out)

    raw = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    return df.withColumn(text, raw).mapInArrow(run, schema)


def map_texts(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], Rows]], schema: str,
              text: str = "text") -> DataFrame:
    """Apply a function to every slice; ``make`` builds it once per task."""
    def task(parts: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
        work = make()
        return map(work, parts)

    return map_partitions(df, task, schema, text)


def map_groups(df: DataFrame, key: str, work: Callable[[pa.Table], Rows], schema: str) -> DataFrame:
    """Apply a function to all rows of each key at once; groups must fit into memory."""
    ship_package(df.sparkSession)
    out = arrow_schema_of(schema)

    def run(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_batch(work(table), out)])

    return df.groupBy(key).applyInArrow(run, schema)
