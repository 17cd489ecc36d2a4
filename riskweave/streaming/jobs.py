"""Structured Streaming jobs over transaction files as they arrive.

Transactions are read with ``readStream`` with the declared schema; a table is
one file, several files, or folders of part files that start with its name.  Every query
keeps its progress (and any aggregation state) in a checkpoint folder, so a
stopped query resumes where it stopped: files already processed are not read
again and results are neither lost nor repeated.  Results go to Parquet
folders; the file sink and the ``foreachBatch`` writers used here are
idempotent per micro-batch.

``trigger(availableNow=True)`` processes everything present and stops, which
is how a scheduled run catches up; a continuously running deployment passes
a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave import schemas
from riskweave.operators import encode
from riskweave.operators import perceptron as pt
from riskweave.operators import weights as wt
from riskweave.operators.enrich import enrich_for_features
from riskweave.operators.folds import collapse_copies
from riskweave.operators.profile import labelled
from riskweave.session import path_exists, store
from riskweave.session import state_dir as progress_dir
from riskweave.sources import sinks, tables


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name``: every file or folder ``<name>*.parquet`` in ``folder``."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _run(writer, trigger_once: bool = True):
    q = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


def stream_class_counts_by_file(spark: SparkSession, data_dir: str,
                                state_dir: str | None = None) -> DataFrame:
    """Running fraud-label counts per training file over a stream of labelled rows.

    The counts are streaming aggregation state in the checkpoint; each
    micro-batch writes the complete current counts, and the latest are returned.
    """
    state_dir = state_dir or progress_dir(spark, "stream_class_counts_by_file", data_dir)
    out = f"{state_dir}/counts"
    stream = labelled(read_stream(spark, data_dir, "card_transactions"))
    counts = stream.groupBy(schemas.SOURCE_FILE, schemas.LABEL).agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_report(batch, f"{out}/batch={batch_id}")

    _run(counts.writeStream.outputMode("complete")
         .option("checkpointLocation", f"{state_dir}/checkpoint").foreachBatch(write))
    saved = spark.read.parquet(out)
    last = saved.agg(F.max("batch")).first()[0]
    return saved.where(F.col("batch") == last).select(schemas.SOURCE_FILE, schemas.LABEL, "n")


def stream_enrich_transactions(spark: SparkSession, data_dir: str,
                               state_dir: str | None = None) -> DataFrame:
    """Enrich labelled transactions as they arrive and append them to a table.

    Stream-static left joins against the three dimension tables; the file
    sink with its checkpoint writes every arrived row exactly once.
    """
    state_dir = state_dir or progress_dir(spark, "stream_enrich_transactions", data_dir)
    out = f"{state_dir}/enriched"
    stream = read_stream(spark, data_dir, "card_transactions")
    fact_cols = [schemas.ID, schemas.SOURCE_FILE, schemas.LABEL, *schemas.AMOUNTS]
    dim_feats = [c for c in schemas.TREE_FEATURES if c not in schemas.AMOUNTS]
    enriched = enrich_for_features(stream, tables.dimensions(spark, data_dir), fact_cols, dim_feats)
    enriched = enriched.select(schemas.ID, schemas.SOURCE_FILE, schemas.LABEL,
                               *schemas.TREE_FEATURES)
    _run(enriched.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{state_dir}/checkpoint").option("path", out))
    return spark.read.schema(enriched.schema).parquet(out)


def stream_score_saved_weights(spark: SparkSession, data_dir: str,
                               state_dir: str | None = None) -> DataFrame:
    """Score scoring transactions as they arrive with the latest usable saved weights."""
    state_dir = state_dir or progress_dir(spark, "stream_score_saved_weights", data_dir)
    out = f"{state_dir}/scores"
    weights = wt.collect_weights(wt.latest_usable(tables.saved_weights(spark, data_dir)))
    stream = read_stream(spark, data_dir, "scoring_transactions")
    scored = wt.score(stream, weights)
    _run(scored.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{state_dir}/checkpoint").option("path", out))
    return spark.read.schema(scored.schema).parquet(out)


def warm_start(saved: list[tuple[int, str, float]], slots: list[str]) -> list[float]:
    """Initial weights for ``slots`` taken from saved weights by feature name.

    Names the saved snapshot lacks start at 0; saved names with no slot are
    ignored, so a snapshot from another vocabulary can still seed training.
    """
    by_name = {}
    for _, name, w in saved:
        by_name.setdefault(name, w)
    return [float(by_name.get(s, 0.0)) for s in slots]


def stream_incremental_perceptron(spark: SparkSession, data_dir: str,
                                  state_dir: str | None = None, rate: float = pt.RATE,
                                  epochs: int = pt.EPOCHS,
                                  shard_rows: int = pt.SHARD_ROWS) -> DataFrame:
    """Update perceptron weights batch by batch as labelled files arrive.

    The stream starts from the latest usable saved snapshot (matched to the
    feature slots by name).  Inside each micro-batch the files present are
    trained in name order, each from the weights the previous one left: serially
    up to ``shard_rows`` rows, a larger file in shards whose weights are mixed.
    A snapshot is saved after each batch; a re-run batch finds its snapshot and
    is skipped.  The vocabulary is fixed when the stream starts, from the
    labelled rows present then; later categories have no slot.
    """
    state_dir = state_dir or progress_dir(spark, "stream_incremental_perceptron", data_dir)
    present = labelled(tables.card_transactions(spark, data_dir))
    indicators = encode.fitted_indicators(encode.vocabulary(present))
    slots = [s.feature for s in encode.perceptron_slots(indicators)]
    saved = wt.collect_weights(wt.latest_usable(tables.saved_weights(spark, data_dir)))
    state = {"weights": warm_start(saved, slots)}
    snaps = f"{state_dir}/snapshots"

    def latest_snapshot():
        if not path_exists(spark, snaps):
            return None, None
        saved = spark.read.parquet(snaps)
        last = saved.agg(F.max("batch")).first()[0]
        rows = saved.where(F.col("batch") == last).orderBy("position").collect()
        return last, [r["weight"] for r in rows]

    def update(batch: DataFrame, batch_id: int) -> None:
        last, w = latest_snapshot()
        if last is not None and last >= batch_id:
            return
        if w is not None:
            state["weights"] = w
        columns = [schemas.SOURCE_FILE, schemas.ID, *schemas.AMOUNTS, *schemas.ENCODED_COLUMNS,
                   schemas.LABEL]
        rows = store(collapse_copies(labelled(batch), columns), "stream_rows")
        files = [r[schemas.SOURCE_FILE] for r in
                 rows.select(schemas.SOURCE_FILE).distinct().orderBy(schemas.SOURCE_FILE).collect()]
        current = state["weights"]
        for f in files:
            part = rows.where(F.col(schemas.SOURCE_FILE) == f)
            fitted = pt.fit_sharded(pt.training_frame(part, count="w"), indicators, rate, epochs,
                                    start=current, shard_rows=shard_rows)
            current = [w for _, _, w in fitted]
        wt.require_usable([(i, s, v) for i, (s, v) in enumerate(zip(slots, current))])
        snap = spark.createDataFrame(
            [(batch_id, i, s, v) for i, (s, v) in enumerate(zip(slots, current))],
            "batch long, position int, feature string, weight double")
        sinks.write_weights(snap, f"{snaps}/batch_id={batch_id:08d}")
        state["weights"] = current

    stream = read_stream(spark, data_dir, "card_transactions")
    _run(stream.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
         .foreachBatch(update))
    _, final = latest_snapshot()
    final = final if final is not None else state["weights"]
    return pt.weight_table(spark, [(i, s, float(v)) for i, (s, v) in enumerate(zip(slots, final))])
