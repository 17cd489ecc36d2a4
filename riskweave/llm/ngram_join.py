"""Link documents whose sets of word 4-grams are alike, and group what is linked.

Two documents link when the Jaccard similarity of their sets is at least
:data:`PERCENT`.  Exact copies are one set.  The join uses relations between
sets to leave out most comparisons:

1. Every set lists its n-grams by rarity.  Similar sets share one of the first
   few, so only those lead to candidates, and n-grams that occur once in the
   corpus lead to none.
2. All sets that share a leading n-gram are candidates of each other.  They
   meet at the n-gram's hub, the set with the smallest share of n-grams of its
   own.  Near copies of one text have the same hub, so a set is sent to few.
3. At a hub, sets lie in order of size.  The sets that can be similar to a
   given one by size are a block; the rest of the list is skipped by position,
   and so are sets that are linked already by way of others.
4. Once a set's overlaps with all others are counted, they bound those of any
   set similar to it: the difference of the two sets is all that can change.
   Most answers follow from the bounds; only open ones are counted.

Sets that meet at a hub but exceed :data:`TASK_GRAMS` are dealt to blocks, and
each pair of blocks is one group, so no group outgrows memory.

Defined results for odd input: a null or empty text has the empty set and is
linked with nothing; a text of fewer than four words is one n-gram; repeated
rows are copies of one set; an empty table gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.arrow_tasks import Rows, map_groups, map_texts
from riskweave.llm.components import smallest_reachable
from riskweave.llm.shared_keys import find_shared
from riskweave.llm.tables import id_and_text, read_table, store
from riskweave.llm.word_codes import U64, mix, run_codes, words_of

#: Words per n-gram, and least similarity of linked sets in percent.
SIZE, PERCENT = 4, 85
#: Occurrences in the corpus at which an n-gram counts as less rare.
RARITY = (2, 32)
#: N-grams that one group compares; larger meetings are cut into blocks.
TASK_GRAMS = 4_000_000
#: Sets whose counted overlaps are kept to bound those of others.
REFERENCES = 32


def gram_sets(texts: list[bytes], size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram codes of every text, and the text of each."""
    words = words_of([t.lower() for t in texts])
    codes = run_codes(words.codes, size)
    text = words.text[:len(codes)]
    inside = text == words.text[size - 1:] if len(codes) else np.empty(0, bool)
    codes, text = codes[inside], text[inside]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = np.zeros(len(short), U64)
    for k in range(size - 1):
        has = words.counts[short] > k
        whole[has] = mix(whole[has] + words.codes[words.first[short[has]] + k] + U64(k + 1))
    codes, text = np.concatenate([codes, whole]), np.concatenate([text, short.astype(np.int32)])
    order = np.lexsort((codes, text))
    codes, text = codes[order], text[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    return codes[new], text[new]


def least_overlap(one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Smallest intersection that links sets of these sizes."""
    return -(-percent * (one + other) // (100 + percent))


def describe_sets(texts: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """Per document: set size, fingerprint, n-grams others may share, and the leading ones."""
    shared = texts.sparkSession.sparkContext.broadcast(
        find_shared(texts, lambda raw: gram_sets(raw, size)[0], RARITY))

    def make():
        def work(batch):
            codes, text = gram_sets(batch.column("text").to_pylist(), size)
            level = shared.value.reached(codes)
            order = np.lexsort((codes, level, text))
            codes, level, text = codes[order], level[order], text[order]
            sizes = np.bincount(text, minlength=batch.num_rows)
            first = np.cumsum(sizes) - sizes
            leading = sizes - -(-percent * sizes // 100) + 1
            may = level > 0
            leads = may & (np.arange(len(codes)) - first[text] < leading[text])
            total = lambda x: np.array([x[a:a + n].sum(dtype=U64) for a, n in zip(first, sizes)],
                                       U64).view(np.int64)
            cut = lambda keep: [codes[a:a + n][keep[a:a + n]].view(np.int64)
                                for a, n in zip(first, sizes)]
            return {"doc_id": batch.column("doc_id"), "n": sizes, "f1": total(mix(codes)),
                    "f2": total(mix(codes ^ U64(0x5851F42D4C957F2D))),
                    "grams": [g.tobytes() for g in cut(may)], "leading": cut(leads),
                    "held": np.bincount(text[may], minlength=batch.num_rows)}
        return work

    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(texts, make, f"doc_id {kind}, n long, f1 long, f2 long, grams binary, "
                                  "leading array<long>, held long")


def meetings(sets: DataFrame) -> DataFrame:
    """Where sets meet: their hubs, each cut into pairs of blocks that fit into a task."""
    own = 1 - F.col("held") / F.col("n")
    leads = sets.select("id", "held", own.alias("own"), F.explode("leading").alias("gram"))
    hubs = (leads.groupBy("gram").agg(F.min(F.struct("own", "id")).id.alias("hub"),
                                      F.count("*").alias("sets")).where("sets > 1"))
    members = store(leads.join(hubs, "gram").select("hub", "id", "held").distinct(), "meetings")
    load = members.groupBy("hub").agg(F.ceil(F.sum("held") * 2 / TASK_GRAMS).alias("blocks"))
    placed = members.join(load, "hub").withColumn("blocks", F.greatest("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    return placed.select("hub", "id", F.explode(pairs).alias("pair")).select("hub", "pair.*", "id")


class _Sets:
    """The sets of one meeting in order of size, with an index from n-gram to sets."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, grams: list[np.ndarray]):
        order = np.lexsort((ids, sizes))
        self.ids, self.sizes = ids[order], sizes[order]
        grams = [grams[i] for i in order]
        self.held = np.fromiter(map(len, grams), np.int64, len(grams))
        names, place = np.unique(np.concatenate(grams), return_inverse=True)
        ends = np.cumsum(self.held)
        self.lists = np.split(place, ends[:-1])
        owner = np.repeat(np.arange(len(ids)), self.held)
        self.owners = owner[np.argsort(place, kind="stable")]
        self.begin = np.searchsorted(np.sort(place), np.arange(len(names) + 1))

    def overlaps(self, i: int) -> np.ndarray:
        """Size of the intersection of set ``i`` with every set."""
        grams = self.lists[i]
        begin, size = self.begin[grams], self.begin[grams + 1] - self.begin[grams]
        at = np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)
        return np.bincount(self.owners[at], minlength=len(self.ids))

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Linked pairs that connect everything that is linked."""
        n = len(self.ids)
        group, found = np.arange(n), []
        counted: list[tuple[int, np.ndarray]] = []
        own = 1 - self.held / self.sizes
        last = np.searchsorted(self.sizes * percent, self.sizes * 100, side="right")
        first = np.searchsorted(self.sizes * 100, self.sizes * percent, side="left")
        done = np.zeros(n, bool)
        for i in np.lexsort((self.ids, own)):
            block = np.arange(first[i], last[i])
            block = block[(group[block] != group[i]) & ~done[block]]
            done[i] = True
            if not len(block):
                continue
            need = least_overlap(self.sizes[i], self.sizes[block], percent)
            linked, open_ = np.zeros(len(block), bool), np.ones(len(block), bool)
            if counted:
                k, near = max(counted, key=lambda c: c[1][i])
                linked = near[block] - (self.held[k] - near[i]) >= need
                open_ = ~linked & (near[block] + self.held[i] - near[i] >= need)
            if open_.any():
                overlap = self.overlaps(i)
                linked |= open_ & (overlap[block] >= need)
                if len(counted) < REFERENCES:
                    counted.append((i, overlap))
            for j in block[linked]:
                if group[j] != group[i]:
                    found.append((self.ids[i], self.ids[j]))
                    group[group == group[j]] = group[i]
        return found


def _link(table: pa.Table, percent: int) -> Rows:
    """Compare all sets that meet in one task, hub by hub."""
    column = lambda name: table.column(name).to_numpy()
    hub, low, high = column("hub"), column("low"), column("high")
    order = np.lexsort((high, low, hub))
    meets = np.stack([hub, low, high])[:, order]
    cuts = np.flatnonzero((np.diff(meets) != 0).any(axis=0)) + 1
    grams, ids, sizes = table.column("grams"), column("id"), column("n")
    found = []
    for rows in np.split(order, cuts):
        if len(rows) > 1:
            sets = [np.frombuffer(grams[int(r)].as_py(), U64) for r in rows]
            found += _Sets(ids[rows], sizes[rows], sets).links(percent)
    return {"a": [a for a, _ in found], "b": [b for _, b in found]}


def link_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs (a, b) of set ids that connect all linked sets."""
    tasks = 8 * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = meetings(sets.drop("grams")).join(sets.select("id", "n", "grams"), "id")
    met = met.withColumn("task", F.pmod(F.xxhash64("hub", "low", "high"), F.lit(tasks)))
    return map_groups(met, "task", lambda table: _link(table, percent), "a long, b long")


def group_similar(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """Per document: set size and the smallest doc_id that its links reach.

    Sets of ``size`` words an n-gram link from a similarity of ``percent`` on.

    ``doc_id`` has to be a whole number.
    """
    texts = id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    described = store(describe_sets(texts, size, percent), "sets")
    groups = store(described.where("n > 0").groupBy("f1", "f2", "n").agg(
        F.min("doc_id").alias("id")), "distinct_sets")
    sets = described.withColumnRenamed("doc_id", "id").join(groups.select("id"), "id", "left_semi")
    reached = smallest_reachable(link_sets(sets, percent))
    names = groups.select("f1", "f2", "n", "id").join(
        reached.withColumnsRenamed({"a": "id", "b": "smallest"}), "id", "left")
    names = names.select("f1", "f2", "n", F.coalesce("smallest", "id").alias("smallest"))
    return described.join(names, ["f1", "f2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.coalesce("smallest", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group every document of ``documents`` with those its links reach."""
    return group_similar(read_table(spark, data_dir, "documents"))
