"""Remove passages that occur more than once in a corpus.

Every word starts a suffix of its document.  The suffixes form trees that hang
under their first words; a suffix passes a tree's inner node at depth
:data:`WINDOW` exactly if its first 35 words also start elsewhere.  The trees
are never built whole but cut apart by prefix:

1. A suffix is dealt by an 8-word sequence within its first 35 words, the one
   with the smallest code.  Equal 35-word sequences pick the same one.  Those
   that occur once in the corpus lead to single suffixes, and drop out.
2. The others are dealt by that sequence to groups that fit into memory.  A
   sequence that a task has met twice is settled there and reported once, so a
   passage in a third of all documents sends one entry per task, not per copy.
3. A group sorts its suffixes by all 35 words; equal neighbours share a deep
   inner node.  The words they cover are removed from their documents.

Defined results for odd input: null and empty texts have no words; repeated
rows repeat all their windows, so texts of 35 words or more vanish in every
copy; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.arrow_tasks import Rows, map_groups, map_partitions, map_texts
from riskweave.llm.shared_keys import find_shared, range_bits
from riskweave.llm.tables import id_and_text, read_table
from riskweave.llm.word_codes import U64, Words, run_codes, sliding, words_of
from riskweave.session import ship_package

#: Words of a passage that must recur, and words of the prefix it is dealt by.
WINDOW, PREFIX = 35, 8
#: Suffixes that a task gathers before it settles and sends them.
TASK_SUFFIXES = 2_000_000

_SPAN = WINDOW - PREFIX + 1


def _suffixes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix codes; for each suffix of 35 words in one text, its index and its dealing code."""
    prefixes = run_codes(words.codes, PREFIX)
    if len(prefixes) < _SPAN:
        return prefixes, np.empty(0, np.int64), prefixes[:0]
    least = sliding(np.minimum, prefixes, _SPAN)
    at = np.flatnonzero(words.text[:len(least)] == words.text[WINDOW - 1:])
    return prefixes, at, least[at]


def prefix_keys(texts: list[bytes]) -> np.ndarray:
    """Codes of all places whose prefix deals some suffix."""
    prefixes, at, least = _suffixes(words_of(texts))
    if not len(at):
        return least
    dealt = np.zeros(len(prefixes) - _SPAN + 1, U64)
    dealt[at] = least
    edge = np.zeros(_SPAN - 1, U64)
    # A prefix deals a suffix if it is the least of one of the windows around it.
    return prefixes[sliding(np.maximum, np.concatenate([edge, dealt, edge]), _SPAN) == prefixes]


def _runs(breaks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs that begin at 0 and after each break."""
    starts = np.concatenate([[0], np.flatnonzero(breaks) + 1]) if size else np.empty(0, np.int64)
    return starts, np.diff(starts, append=size)


class _Gathered:
    """Suffixes of many texts: their row, place, dealing code and 35-word code."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, rows: tuple[np.ndarray, np.ndarray], texts: list[bytes], shared) -> None:
        words = words_of(texts)
        _, at, least = _suffixes(words)
        keep = shared.reached(least) > 0
        at, least = at[keep], least[keep]
        text = words.text[at]
        self.parts.append((rows[0][text], rows[1][text], at - words.first[text], least,
                           run_codes(words.codes, WINDOW)[at]))
        self.size += len(at)

    def send(self, bits: int) -> Rows:
        """One row per group: open suffixes as runs, settled codes, and settled runs."""
        a, b, place, least, code = (np.concatenate(x) for x in zip(*self.parts))
        self.parts, self.size = [], 0
        known, where, times = np.unique(code, return_inverse=True, return_counts=True)
        group = (least >> U64(64 - bits)).astype(np.int64)
        settled = times[where] > 1
        rows: Rows = {name: [] for name in ("group", "a", "b", "place", "size", "codes",
                                            "settled", "da", "db", "dplace", "dsize")}
        first = np.zeros(len(known), np.int64)
        first[where[::-1]] = np.arange(len(code))[::-1]
        order = np.argsort(group, kind="stable")
        names, begin = np.unique(group[order], return_index=True)
        for name, chosen in zip(names, np.split(order, begin[1:])):
            rows["group"].append(name)
            for prefix, mine in (("", chosen[~settled[chosen]]), ("d", chosen[settled[chosen]])):
                gaps = ((np.diff(place[mine]) != 1) | (np.diff(a[mine]) != 0)
                        | (np.diff(b[mine]) != 0))
                start, size = _runs(gaps, len(mine))
                rows[f"{prefix}a"].append(a[mine][start].tobytes())
                rows[f"{prefix}b"].append(b[mine][start].tobytes())
                rows[f"{prefix}place"].append(place[mine][start].tobytes())
                rows[f"{prefix}size"].append(size.tobytes())
                if prefix:
                    rows["settled"].append(code[mine][first[where[mine]] == mine].tobytes())
                else:
                    rows["codes"].append(code[mine].tobytes())
        return rows


_SENT = ("group long, a binary, b binary, place binary, size binary, codes binary, "
         "settled binary, da binary, db binary, dplace binary, dsize binary")
_RANGES = "a long, b long, start long, stop long"


def _deep_nodes(table: pa.Table) -> Rows:
    """Word ranges of a group's suffixes that share all 35 words with another suffix."""
    column = lambda name, kind=np.int64: np.frombuffer(
        b"".join(table.column(name).to_pylist()), kind)
    codes, settled, size = column("codes", U64), column("settled", U64), column("size")
    ordered = np.sort(np.concatenate([codes, settled, settled]))
    deep = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    found = np.isin(codes, deep)
    run = np.repeat(np.arange(len(size)), size)
    place = column("place")[run] + np.arange(len(codes)) - (np.cumsum(size) - size)[run]
    run, place = run[found], place[found]
    start, length = _runs((np.diff(run) != 0) | (np.diff(place) != 1), len(run))
    starts = np.concatenate([place[start], column("dplace")])
    lengths = np.concatenate([length, column("dsize")])
    return {"a": np.concatenate([column("a")[run[start]], column("da")]),
            "b": np.concatenate([column("b")[run[start]], column("db")]),
            "start": starts, "stop": starts + lengths + WINDOW - 1}


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Ranges of words to remove, by the two halves ``a`` and ``b`` of a row's fingerprint."""
    shared = texts.sparkSession.sparkContext.broadcast(find_shared(texts, prefix_keys))
    bits = range_bits(texts)

    def task(parts) -> Iterator[Rows]:
        gathered = _Gathered()
        for part in parts:
            rows = part.column("a").to_numpy(), part.column("b").to_numpy()
            gathered.add(rows, part.column("text").to_pylist(), shared.value)
            if gathered.size >= TASK_SUFFIXES:
                yield gathered.send(bits)
        if gathered.size:
            yield gathered.send(bits)

    sent = map_partitions(texts.select("a", "b", "text"), task, _SENT)
    return map_groups(sent, "group", _deep_nodes, _RANGES)


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Every document without its repeated passages: word counts and the kept text."""
    ship_package(docs.sparkSession)
    texts = id_and_text(docs).withColumns({"a": F.xxhash64("doc_id", "text"),
                                           "b": F.xxhash64("text", "doc_id")})
    ranges = repeated_ranges(texts).groupBy("a", "b").agg(
        F.collect_set(F.struct("start", "stop")).alias("ranges"))

    def make():
        def cut(batch):
            rows = {"doc_id": batch.column("doc_id"), "n_words": [], "n_removed": [], "kept": []}
            for raw, found in zip(batch.column("text").to_pylist(),
                                  batch.column("ranges").to_pylist()):
                words = raw.split()
                keep = np.ones(len(words), bool)
                for r in found or ():
                    keep[r["start"]:r["stop"]] = False
                left = [words[i] for i in np.flatnonzero(keep)] if found else words
                rows["n_words"].append(len(words))
                rows["n_removed"].append(len(words) - len(left))
                rows["kept"].append(b" ".join(left).decode())
            return rows
        return cut

    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(texts.join(ranges, ["a", "b"], "left").select("doc_id", "text", "ranges"),
                     make, f"doc_id {kind}, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from every whole text of ``documents``; digest what is kept."""
    kept = remove_repeated(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
