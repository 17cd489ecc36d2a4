"""Find stretches of words that repeat with a period, and cut them to one period.

A run is a stretch of at least :data:`MIN_WORDS` words and :data:`MIN_PERIODS`
periods in which words one period apart are equal; it is as long, and its period
as short, as can be.  Machine-made text is full of them: counters, menus, loops
of a model that got stuck.

1. Each word of a run occurs in it once a period.  A word that occurs more rarely
   within its segment can't be part of a run there, and splits the segment.  This
   is repeated with the smaller segments until they stay whole.
2. The segments left are scanned for lags.  For periods up to some power of two,
   runs of that many words are compared: inside a run, each occurs again exactly
   one period later, and not earlier.  Neighbours with the same lag make up a run.

The work grows with the length of a text, not with its square.

Defined results for odd input: null and empty texts have no words and no runs;
runs never cross from one document to the next; repeated rows have the same runs;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.arrow_tasks import Rows, map_texts
from riskweave.llm.tables import id_and_text
from riskweave.llm.word_codes import pair, words_of

#: A run has at least so many words and so many periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Splitting ends once a pass takes away less than this share of the words it looks at.
LEAST_GONE = 0.02


def _segments(place: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number every stretch of neighbouring places in one group; also each one's size."""
    if not len(place):
        return place, place
    breaks = (np.diff(place) != 1) | (np.diff(group) != 0)
    number = np.concatenate([[0], np.cumsum(breaks)])
    return number, np.bincount(number)


def split_by_frequency(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may be in a run, and the segment of each."""
    place, group = np.arange(len(codes)), text.astype(np.int64)
    whole: list[np.ndarray] = []
    while len(place):
        group, sizes = _segments(place, group)
        long_enough = sizes[group] >= MIN_WORDS
        place, group = place[long_enough], group[long_enough]
        key = pair(codes[place], group.astype(np.uint64))
        _, which, times = np.unique(key, return_inverse=True, return_counts=True)
        often = times[which] >= MIN_PERIODS
        hurt = np.bincount(group, ~often, len(sizes))[group] > 0
        whole.append(place[~hurt])
        if np.count_nonzero(~often) < LEAST_GONE * np.count_nonzero(hurt):
            whole.append(place[hurt & often])
            break
        place, group = place[hurt & often], group[hurt & often]
    kept = np.sort(np.concatenate(whole)) if whole else place
    return kept, _segments(kept, text[kept])[0]


def find_runs(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows of first word, length and period of every run, by first word and period.

    ``text`` numbers the text of each word; words are numbered through all texts.
    """
    place, segment = split_by_frequency(codes, text)
    grams, size, found = codes[place], 1, []
    while len(place):
        # Periods above half of ``size`` and up to it.
        shortest = max(MIN_WORDS, MIN_PERIODS * (size // 2 + 1))
        wide = np.bincount(segment)[segment] >= shortest
        place, segment, grams = place[wide], segment[wide], grams[wide]
        inside = np.flatnonzero(segment[:len(segment) - size + 1] == segment[size - 1:])
        inside = inside[np.argsort(grams[inside], kind="stable")]
        here, then = inside[:-1], inside[1:]
        lag = then - here
        again = ((grams[here] == grams[then]) & (segment[here] == segment[then])
                 & (lag > size // 2) & (lag <= size))
        order = np.argsort(here[again])
        here, lag = here[again][order], lag[again][order]
        number, lengths = _segments(here, lag)
        if len(here):
            first = np.flatnonzero(np.diff(number, prepend=-1))
            period = lag[first]
            length = lengths - 1 + period + size
            is_run = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
            found.append(np.stack([place[here[first]], length, period], 1)[is_run])
        grams = np.concatenate([pair(grams[:-size], grams[size:]), grams[-size:]])
        size *= 2
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document's words, runs, and text with one period left of each run.

    ``runs`` lists start (a word's number in the text), length and period.  Only
    words that no run repeats are kept in ``collapsed``, joined by one space.
    """
    def make():
        def work(batch: pa.RecordBatch) -> Rows:
            raw = batch.column("text").to_pylist()
            words = words_of(raw)
            runs = find_runs(words.codes, words.text)
            text = words.text[runs[:, 0]]
            runs[:, 0] -= words.first[text]
            cuts = np.searchsorted(text, np.arange(len(raw) + 1)).astype(np.int32)
            kept = []
            for content, begin, end in zip(raw, cuts, cuts[1:]):
                left = content.split()
                if begin < end:
                    keep = np.ones(len(left), bool)
                    for start, length, period in runs[begin:end]:
                        keep[start + period:start + length] = False
                    left = [left[i] for i in np.flatnonzero(keep)]
                kept.append(b" ".join(left).decode())
            listed = pa.StructArray.from_arrays([pa.array(column) for column in runs.T],
                                                ["start", "length", "period"])
            return {"doc_id": batch.column("doc_id"), "n_words": words.counts,
                    "runs": pa.ListArray.from_arrays(cuts, listed), "collapsed": kept}
        return work

    texts = id_and_text(docs)
    return map_texts(texts, make, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, "
                     "n_words long, runs array<struct<start:long,length:long,period:long>>, "
                     "collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run with most periods; of equal ones the first, then the one of shortest period."""
    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        later = F.when(a["start"] == b["start"], a["period"] - b["period"]).otherwise(
            a["start"] - b["start"])
        return F.signum(F.when(more == 0, later).otherwise(more)).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the strongest one, and digests of runs and kept text."""
    best = strongest_run(F.col("runs"))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    digest = lambda column: F.sha2(column.cast("binary"), 256)
    exponent = F.expr("1000 * best.length div best.period")
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")],
        exponent.alias("exponent_milli"), digest(listed).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"))
