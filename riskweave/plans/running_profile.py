"""A profile of the training amounts and label that grows with each monthly file.

Every file is read once: its profile, with a summary of its sorted values, is
saved, and the profile to date is put together from the saved ones.  A summary
holds up to :data:`POINTS` values at even ranks; a column with no more values than
that is kept whole, so small files lose nothing.  Merged quartiles are off by half
a point of each file at most, one in 4,000 of the rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave import schemas
from riskweave.operators.profile import QUARTILES, unpivot_values
from riskweave.operators.ranking import running_totals
from riskweave.session import path_exists, state_dir
from riskweave.sources import tables

FILE = schemas.SOURCE_FILE
COLUMNS = [*schemas.AMOUNTS, schemas.LABEL]
#: Most values in the summary of one column of one file.
POINTS = 2_000


def file_profiles(rows: DataFrame) -> DataFrame:
    """Per file and column: count, mean, squared deviations, range and value summary."""
    keys = [FILE, "column_name"]
    values = unpivot_values(rows, COLUMNS, [FILE]).drop("position")
    means = values.groupBy(*keys).agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                                      F.min("value").alias("min"), F.max("value").alias("max"))
    counted = values.where("value IS NOT NULL").groupBy(*keys, "value").agg(F.count("*").alias("w"))
    ranked = running_totals(counted, ["value"], keys).join(means, keys)
    points = F.least(F.col("n"), F.lit(POINTS))
    # How many of the evenly spaced ranks lie before the first ``x`` values.
    before = lambda x: F.ceil((2 * x * points - F.col("n")) / (2 * F.col("n")))
    held = before(F.col("w_before") + F.col("w")) - before(F.col("w_before"))
    summary = ranked.withColumn("held", held).groupBy(*keys).agg(
        F.sum(F.col("w") * (F.col("value") - F.col("mean")) ** 2).alias("squares"),
        F.collect_list(F.when(F.col("held") > 0, F.struct(
            "value", (F.col("held") * F.col("n") / points).alias("weight")))).alias("points"))
    return means.join(summary, keys, "left")


def merge_profiles(saved: DataFrame) -> DataFrame:
    """The profile of every file together with all files before it in name order."""
    keys = [FILE, "column_name"]
    later = saved.select(F.col(FILE).alias("_to"), F.col("column_name").alias("_column"))
    pairs = later.join(saved, (F.col("_column") == F.col("column_name")) & (F.col(FILE) <= F.col("_to"))
                       ).drop(FILE, "_column").withColumnRenamed("_to", FILE)
    mean = F.sum(F.col("n") * F.col("mean")) / F.sum("n")
    whole = pairs.groupBy(*keys).agg(F.sum("n").alias("n_all"), F.when(F.sum("n") > 0, mean).alias("m"),
                                     F.min("min").alias("min_all"), F.max("max").alias("max_all"))
    joined = pairs.join(whole, keys)
    squares = F.sum(F.col("squares") + F.col("n") * (F.col("mean") - F.col("m")) ** 2)
    spread = joined.groupBy(*keys, "n_all", "m", "min_all", "max_all").agg(squares.alias("squares"))

    points = joined.select(*keys, "n_all", F.inline("points")).groupBy(*keys, "n_all", "value").agg(
        F.sum("weight").alias("weight"))
    order = Window.partitionBy(*keys).orderBy("value")
    reached = points.withColumn("up_to", F.sum("weight").over(order))
    # The value that covers the rank nearest to the quartile; sums of weights may be a hair short.
    quartile = lambda q: F.min(F.when(
        F.col("up_to") > F.round(q * (F.col("n_all") - 1)) + 1e-6, F.col("value")))
    found = reached.groupBy(*keys).agg(*[quartile(q).alias(name) for q, name in
                                         zip(QUARTILES, ("p25", "p50", "p75"))])
    std = F.when(F.col("n_all") > 1, F.sqrt(F.col("squares") / (F.col("n_all") - 1)))
    return spread.join(found, keys, "left").select(
        *keys, F.col("n_all").alias("n"), F.col("m").alias("mean"), std.alias("std"),
        F.col("min_all").alias("min"), "p25", "p50", "p75", F.col("max_all").alias("max"))


def profile_training_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the training amounts and label up to each file; only new files are read."""
    folder = f"{state_dir(spark, 'training_profile', data_dir)}/files"
    rows = tables.card_transactions(spark, data_dir)
    done = []
    if path_exists(spark, folder):
        done = [r[0] for r in spark.read.parquet(folder).select(FILE).distinct().collect()]
    new = [r[0] for r in rows.select(FILE).distinct().collect() if r[0] not in done]
    if new or not done:
        file_profiles(rows.where(F.col(FILE).isin(new))).write.parquet(
            f"{folder}/run={uuid.uuid4().hex}")
    return merge_profiles(spark.read.parquet(folder).drop("run"))
