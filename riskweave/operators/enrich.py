"""Enrichment: left equi-joins of a fact table to its dimension tables.

A fact row appears once per matching dimension row and once, with null
dimension columns, when nothing matches; a null key matches nothing.  Output
columns are the fact columns followed by each dimension's non-key columns in
join order.  A non-key name that already exists gets ``_x`` on the existing
column and ``_y`` on the incoming one.

Scale: Spark picks a broadcast hash join when a dimension's estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` (a checked size), otherwise a
sort-merge join, whose hot keys AQE's skew-join handling splits.  Null fact
keys, which can be a large share of the rows (transactions without a
terminal), are spread over all shuffle partitions by a salt that can never
match a dimension row, so they do not pile up in the single partition that
null would hash to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave import schemas

#: Number of shuffle slots over which null-keyed fact rows are spread.
NULL_KEY_SPREAD = 1024


def left_join_dimension(fact: DataFrame, dim: DataFrame, key: str,
                        spread_nulls: bool = True,
                        spread_by: Sequence[str] | None = None) -> DataFrame:
    """Left-join ``dim`` to ``fact`` on ``key`` (null keys match nothing).

    Rows with a null key are spread by the columns ``spread_by``, all by default.
    """
    fact_cols = list(fact.columns)
    dim_cols = [c for c in dim.columns if c != key]
    clash = [c for c in dim_cols if c in fact_cols]
    f = fact.withColumnsRenamed({c: f"{c}_x" for c in clash}) if clash else fact
    d = dim.withColumnsRenamed({c: f"{c}_y" for c in clash}) if clash else dim
    out_fact = [f"{c}_x" if c in clash else c for c in fact_cols]
    out_dim = [f"{c}_y" if c in clash else c for c in dim_cols]

    dk = "__dim_key"
    d = d.withColumnRenamed(key, dk)
    if spread_nulls:
        salt = F.when(F.col(key).isNull(),
                      1 + F.pmod(F.xxhash64(*(spread_by or out_fact)), F.lit(NULL_KEY_SPREAD)))
        f = f.withColumn("__salt", F.coalesce(salt, F.lit(0)).cast("long"))
        # Always 0, but computed from the key: a constant would drop out of the shuffle keys.
        d = d.withColumn("__dsalt", F.pmod(F.xxhash64(dk), F.lit(1)))
        cond = (f[key] == d[dk]) & (f["__salt"] == d["__dsalt"])
    else:
        cond = f[key] == d[dk]
    joined = f.join(d, cond, "left")
    return joined.select(*[f[c] for c in out_fact], *[d[c] for c in out_dim])


def enrich(fact: DataFrame, dims: dict[str, DataFrame],
           order: Sequence[tuple[str, str]] = schemas.DIMENSIONS) -> DataFrame:
    """Left-join every dimension in ``order`` ((table, key) pairs).

    Dimensions with the most columns are joined last, so that earlier joins do not
    shuffle those columns.  Names that clash depend on the order, which then stays.
    """
    names = [*fact.columns, *[c for name, key in order for c in dims[name].columns if c != key]]
    clash = len({c.lower() for c in names}) < len(names)
    out, spread_by = fact, fact.columns
    for name, key in order if clash else sorted(order, key=lambda pair: len(dims[pair[0]].columns)):
        # a key that nothing reads after its own join needn't be shuffled again
        spread_by = [c for c in spread_by if c != key]
        out = left_join_dimension(out, dims[name], key, spread_by=None if clash else spread_by)
    return out if clash else out.select(*names)


def enrich_for_features(fact: DataFrame, dims: dict[str, DataFrame],
                        fact_columns: Sequence[str], feature_columns: Sequence[str]) -> DataFrame:
    """Enrich, keeping only the fact columns and dimension features asked for.

    Dimensions are pruned to their key and the features they hold before the
    join, so the shuffle and broadcast carry only those columns.
    """
    fact_cols = list(dict.fromkeys(list(fact_columns) + [k for _, k in schemas.DIMENSIONS]))
    pruned = {}
    for name, key in schemas.DIMENSIONS:
        keep = [c for c in dims[name].columns if c in feature_columns and c != key]
        pruned[name] = dims[name].select(key, *keep)
    out = enrich(fact.select(*fact_cols), pruned)
    wanted = list(dict.fromkeys(list(fact_columns) + [c for c in feature_columns
                                                      if c not in fact_columns]))
    return out.select(*wanted)
