"""Decision-tree jobs: root split, node table, cross-validated leaf budget, scoring.

All jobs start from the labelled transactions enriched with the thirteen
tree features.  Folds are assigned by exact distributed ranks.  The training
table is stored once among the session's shared work files, since later steps
read it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave import schemas
from riskweave.functions.columns import hard_label_auc
from riskweave.operators import folds as folding
from riskweave.operators import profile
from riskweave.operators import tree as trees
from riskweave.operators.enrich import enrich_for_features
from riskweave.session import cut_lineage, job_dir, store
from riskweave.sources import sinks, tables

FEATURES = list(schemas.TREE_FEATURES)
LABEL = schemas.LABEL
K_FOLDS = 5
MAX_LEAVES = 15
MIN_LEAVES = 2
DEFAULT_BUDGET = 8


def enriched_tree_rows(spark: SparkSession, data_dir: str, fact_name: str = "card_transactions",
                       labelled_only: bool = True, with_id: bool = True) -> DataFrame:
    """Id, the tree features and (for labelled facts) the label, after the three joins.

    Without the id, which is the longest column, the joins shuffle less.
    """
    fact = tables.read_table(spark, data_dir, fact_name)
    if labelled_only:
        fact = profile.labelled(fact, LABEL)
    ids = [schemas.ID] if with_id else []
    fact_cols = [*ids, *[c for c in FEATURES if c in fact.columns]]
    if LABEL in fact.columns:
        fact_cols.append(LABEL)
    dim_feats = [c for c in FEATURES if c not in fact.columns]
    out = enrich_for_features(fact, tables.dimensions(spark, data_dir), fact_cols, dim_feats)
    return out.select(*ids, *FEATURES, *([LABEL] if LABEL in fact.columns else []))


def _features_as_double(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in FEATURES})


def weighted_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and label of every row, stored, each row counting once."""
    return stored_training_rows(enriched_tree_rows(spark, data_dir, with_id=False))


def stored_training_rows(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Features, label and the columns ``keep`` of ``rows``, stored, each row counting once."""
    rows = _features_as_double(rows).select(*FEATURES, LABEL, *(keep or []))
    return store(rows, "training_rows").withColumn("w", F.lit(1).cast("long"))


def folded_training_table(rows: DataFrame, k: int = K_FOLDS) -> DataFrame:
    """Features, label, fold and copy count of every row, stored.

    Folds are stratified and unshuffled, in TX_ID order, over the enriched
    rows (join copies included).
    """
    rows = store(_features_as_double(rows).select(schemas.ID, LABEL, *FEATURES), "training_rows")
    folded = folding.stratified_folds_of_rows(rows, LABEL, schemas.ID, k=k)
    return folded.select(*FEATURES, LABEL, "fold", "w")


def fold_members(k: int, with_full: bool) -> dict[int, F.Column]:
    """Model m < k trains on folds other than m; model k (optional) on every row."""
    members = {m: F.col("fold") != F.lit(m) for m in range(k)}
    if with_full:
        members[k] = F.lit(True)
    return members


def grow(table: DataFrame, members: dict, max_leaves: int, max_bins: int | None = None):
    return trees.TreeGrower(table, FEATURES, LABEL, members, max_leaves,
                            max_bins=max_bins).grow()


# -- single fits ------------------------------------------------------------

def _root_split_frame(spark: SparkSession, tree: trees.Tree) -> DataFrame:
    schema = ("feature string, position int, threshold double, gain double, n0_left long, "
              "n1_left long, n0_right long, n1_right long, p_fraud_left double, "
              "p_fraud_right double")
    root = tree.nodes[0]
    if root.split is None:
        return spark.createDataFrame([], schema)
    s = root.split
    row = (FEATURES[s.feature], s.feature, s.threshold, s.gain, s.l0, s.l1, s.r0, s.r1,
           tree.p_fraud(s.l0, s.l1), tree.p_fraud(s.r0, s.r1))
    return spark.createDataFrame([row], schema)


def tree_root_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best first split of the class-balanced tree over the thirteen features."""
    table = weighted_training_table(spark, data_dir)
    tree = grow(table, {0: F.lit(True)}, 2)[0]
    return _root_split_frame(spark, tree)


def tree_root_split_binned(spark: SparkSession, data_dir: str, max_bins: int = 64) -> DataFrame:
    """Best first split when thresholds are limited to approximate quantile cuts."""
    # quantiles are those of the distinct rows
    rows = _features_as_double(enriched_tree_rows(spark, data_dir, with_id=False))
    table = cut_lineage(folding.collapse_copies(rows, [*FEATURES, LABEL]))
    tree = grow(table, {0: F.lit(True)}, 2, max_bins=max_bins)[0]
    return _root_split_frame(spark, tree)


def tree_fit_nodes(spark: SparkSession, data_dir: str, max_leaves: int = MAX_LEAVES) -> DataFrame:
    """Node table of the tree grown best-first on every labelled row up to the budget."""
    table = weighted_training_table(spark, data_dir)
    tree = grow(table, {0: F.lit(True)}, max_leaves)[0]
    return spark.createDataFrame(trees.node_rows(tree, FEATURES), trees.NODE_SCHEMA)


def score_rows(scoring: DataFrame, tree: trees.Tree, budget: int | None = None) -> DataFrame:
    """TX_ID and the class-weighted fraud probability of each row's leaf."""
    p = trees.leaf_expr(tree, FEATURES, budget, output="p_fraud")
    return scoring.select(schemas.ID, p.alias("TX_FRAUD"))


def _write_and_reload(spark: SparkSession, scores: DataFrame, path: str) -> DataFrame:
    sinks.write_scores(scores, path)
    return sinks.read_scores(spark, path, "TX_ID string, TX_FRAUD double")


def two_leaf_tree_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the two-leaf tree on all labelled rows and score every scoring row."""
    table = weighted_training_table(spark, data_dir)
    tree = grow(table, {0: F.lit(True)}, 2)[0]
    scoring = _features_as_double(enriched_tree_rows(spark, data_dir, "scoring_transactions",
                                                     labelled_only=False))
    out_dir = out_dir or job_dir(spark, "two_leaf_tree_scores", fresh=True)
    scores = _write_and_reload(spark, score_rows(scoring, tree), f"{out_dir}/scores")
    sinks.publish(spark, "two_leaf_tree_scores", data_dir, out_dir)
    return scores


# -- cross-validation ---------------------------------------------------------

def _fold_counts(table: DataFrame, grown: dict[int, trees.Tree], k: int,
                 features: list[str]) -> DataFrame:
    """Copies per (model, role, final leaf, label) for the fold models."""
    entries = [F.struct(F.lit(m).alias("m"), trees.leaf_expr(grown[m], features).alias("leaf"))
               for m in range(k)]
    routed = table.select(F.col(LABEL).alias("_y"), "fold", "w",
                          F.explode(F.array(*entries)).alias("_e"))
    role = F.when(F.col("fold") == F.col("_e.m"), F.lit("valid")).otherwise(F.lit("train"))
    return (routed.select(F.col("_e.m").alias("m"), role.alias("role"),
                          F.col("_e.leaf").alias("leaf"), "_y", "w")
            .groupBy("m", "role", "leaf", "_y").agg(F.sum("w").alias("w")))


def cv_auc_by_fold(spark: SparkSession, table: DataFrame, grown: dict[int, trees.Tree], k: int,
                   max_budget: int, features: list[str] | None = None) -> DataFrame:
    """Train and validation hard-label AUC per (leaf budget, fold).

    Each row is routed once to its final leaf in every fold model; the leaf
    it would reach under a smaller budget is its ancestor created by the
    first ``budget - 1`` splits, looked up in a small table, so all budgets
    are scored from one aggregation.
    """
    counts = _fold_counts(table, grown, k, features or FEATURES)
    anc = [(m, *row) for m in range(k) for row in trees.ancestry_rows(grown[m], max_budget)]
    anc_df = spark.createDataFrame(anc, "m int, leaf int, leaves int, node int, pred int")
    joined = counts.join(F.broadcast(anc_df), on=["m", "leaf"], how="inner")
    y, p, w = F.col("_y"), F.col("pred"), F.col("w")

    def wsum(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0))

    conf = joined.groupBy("leaves", "m", "role").agg(
        wsum((y == 1) & (p == 1)).alias("tp"), wsum((y == 0) & (p == 1)).alias("fp"),
        wsum((y == 0) & (p == 0)).alias("tn"), wsum((y == 1) & (p == 0)).alias("fn"))
    auc = conf.select("leaves", "m", "role", hard_label_auc(
        F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")).alias("auc"))
    return (auc.groupBy("leaves", F.col("m").alias("fold"))
            .agg(F.first(F.when(F.col("role") == "train", F.col("auc")), ignorenulls=True)
                 .alias("train_auc"),
                 F.first(F.when(F.col("role") == "valid", F.col("auc")), ignorenulls=True)
                 .alias("valid_auc"))
            .select(F.col("leaves").cast("int"), F.col("fold").cast("int"), "train_auc",
                    "valid_auc"))


#: Gaps that agree to so many decimals are ties.
GAP_DECIMALS = 12


def sweep_from_folds(by_fold: DataFrame) -> DataFrame:
    """Mean train and validation AUC over folds and their gap, per leaf budget."""
    def mean(name: str):
        # summed in fold order, so the last bits don't depend on the order of the rows
        scores = F.array_sort(F.collect_list(F.when(F.col(name).isNotNull(),
                                                    F.struct("fold", F.col(name).alias("auc")))))
        total = F.aggregate(scores, F.lit(0.0), lambda done, s: done + s.auc)
        return F.when(F.size(scores) > 0, total / F.size(scores)).alias(name)

    return (by_fold.groupBy("leaves").agg(mean("train_auc"), mean("valid_auc"))
            .withColumn("gap", F.col("train_auc") - F.col("valid_auc"))
            .select("leaves", "train_auc", "valid_auc", "gap"))


def choose_budget(sweep_rows: list, default: int = DEFAULT_BUDGET) -> tuple[int, float | None]:
    """Smallest signed gap (smaller budget on ties); ``default`` when no gap is defined."""
    best, best_gap = default, None
    for r in sorted(sweep_rows, key=lambda r: r["leaves"]):
        g = r["gap"]
        if g is None or g != g:
            continue
        if best_gap is None or round(g, GAP_DECIMALS) < round(best_gap, GAP_DECIMALS):
            best, best_gap = int(r["leaves"]), float(g)
    return best, best_gap


def _cv(spark: SparkSession, data_dir: str, with_full: bool, max_leaves: int = MAX_LEAVES):
    return cross_validate_rows(spark, enriched_tree_rows(spark, data_dir), with_full, max_leaves)


def cross_validate_rows(spark: SparkSession, rows: DataFrame, with_full: bool,
                        max_leaves: int = MAX_LEAVES):
    """Folded table of ``rows``, the grown trees, and AUC by leaf budget and fold."""
    table = folded_training_table(rows)
    grown = grow(table, fold_members(K_FOLDS, with_full), max_leaves)
    by_fold = cv_auc_by_fold(spark, table, grown, K_FOLDS, max_leaves).persist()
    return table, grown, by_fold


def tree_cv_auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation AUC for every leaf budget 2-15 and every stratified fold."""
    return _cv(spark, data_dir, with_full=False)[2]


def tree_leaf_budget_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean train and validation AUC and their gap for each leaf budget 2-15."""
    return sweep_from_folds(_cv(spark, data_dir, with_full=False)[2])


def select_leaf_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaf budget with the smallest signed train-minus-validation gap."""
    sweep = sweep_from_folds(_cv(spark, data_dir, with_full=False)[2]).collect()
    leaves, gap = choose_budget(sweep)
    return spark.createDataFrame([(leaves, gap)], "leaves int, gap double")


def two_leaf_tree_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stratified fold: the two-leaf tree's split and its train and validation AUC."""
    table, grown, by_fold = _cv(spark, data_dir, with_full=False, max_leaves=2)
    splits = []
    for m in range(K_FOLDS):
        root = grown[m].nodes[0]
        splits.append((m, FEATURES[root.split.feature] if root.split else None,
                       root.split.threshold if root.split else None))
    sdf = spark.createDataFrame(splits, "fold int, feature string, threshold double")
    two = by_fold.where(F.col("leaves") == 2).select("fold", "train_auc", "valid_auc")
    return sdf.join(two, on="fold", how="left").select("fold", "feature", "threshold",
                                                       "train_auc", "valid_auc")


def tree_fraud_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole tree job: enrich, tune the leaf budget, refit, score and write every scoring row.

    The result takes the place of the last one for readers who ask
    :func:`riskweave.sources.sinks.published`.  Besides the scores (``scores/``, CSV with header)
    the job writes the class counts, the sweep, the chosen budget, the final
    node table and a numeric profile of the enriched scoring rows.
    """
    out_dir = out_dir or job_dir(spark, "tree_fraud_scoring", fresh=True)
    tx = tables.card_transactions(spark, data_dir)
    sinks.write_report(profile.class_counts(tx).select(LABEL, "n"), f"{out_dir}/class_counts")
    table, grown, by_fold = _cv(spark, data_dir, with_full=True)
    sweep = sweep_from_folds(by_fold)
    sweep_rows = sweep.collect()
    sinks.write_report(sweep, f"{out_dir}/leaf_budget_sweep")
    leaves, gap = choose_budget(sweep_rows)
    sinks.write_report(spark.createDataFrame([(leaves, gap)], "leaves int, gap double"),
                       f"{out_dir}/chosen_budget")
    final = grown[K_FOLDS]
    sinks.write_report(spark.createDataFrame(trees.node_rows(final, FEATURES, leaves),
                                             trees.NODE_SCHEMA), f"{out_dir}/tree_nodes")
    scoring_tx = tables.scoring_transactions(spark, data_dir)
    enriched = enrich_for_features(scoring_tx, tables.dimensions(spark, data_dir),
                                   [c for c in schemas.SCORING_NUMERIC if c in scoring_tx.columns]
                                   + [schemas.ID],
                                   [c for c in schemas.SCORING_NUMERIC if c not in scoring_tx.columns])
    sinks.write_report(profile.describe_numeric(enriched, schemas.SCORING_NUMERIC),
                       f"{out_dir}/scoring_profile")
    scoring = _features_as_double(enriched_tree_rows(spark, data_dir, "scoring_transactions",
                                                     labelled_only=False))
    by_fold.unpersist()
    scores = _write_and_reload(spark, score_rows(scoring, final, leaves), f"{out_dir}/scores")
    sinks.publish(spark, "tree_fraud_scoring", data_dir, out_dir)
    return scores


def feature_importance(tree: trees.Tree, features: list[str]) -> list[tuple]:
    """Per feature: splits using it, summed gain and its share of all gain."""
    total = sum(n.split.gain for n in tree.nodes.values() if n.split)
    out = []
    for i, f in enumerate(features):
        gains = [n.split.gain for n in tree.nodes.values() if n.split and n.split.feature == i]
        share = (sum(gains) / total) if total > 0 else None
        out.append((f, i, len(gains), float(sum(gains)), share))
    return out


def tree_feature_importance(spark: SparkSession, data_dir: str,
                            max_leaves: int = MAX_LEAVES) -> DataFrame:
    """How much of the tree's class-weighted gain each of the thirteen features provides."""
    table = weighted_training_table(spark, data_dir)
    tree = grow(table, {0: F.lit(True)}, max_leaves)[0]
    return spark.createDataFrame(feature_importance(tree, FEATURES),
                                 "feature string, position int, n_splits int, gain double, "
                                 "gain_share double")
