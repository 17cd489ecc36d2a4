"""Mine phrases whose words occur together far more often than apart.

Every word opens one window: the word and the words after it, padded where the
piece of text ends.  Only these longest windows are counted; a Spark ROLLUP over
their word columns then sums them to the counts of all shorter phrases, since each
occurrence of a phrase is the beginning of exactly one window.

Most windows occur once, and would fill the shuffle for nothing.  So a first pass
marks the beginnings of windows that may reach the least count of a phrase, in a
bitmap of fixed size, and every window is padded from its first unmarked beginning
on: no phrase that goes on there can qualify.

Defined results for odd input: null and empty texts have no words; texts without a
language share the language ``und``; repeated rows count each time; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.arrow_tasks import Rows, map_partitions
from riskweave.llm.shared_keys import find_shared
from riskweave.llm.tables import read_table, store, text_of
from riskweave.llm.word_codes import U64, pair, words_of

#: Words of the longest phrase, and occurrences that a phrase needs.
LONGEST, LEAST = 3, 10
#: A phrase goes if a longer one around it has this share of its occurrences, in percent.
COVERED = 50
#: Phrases reported for each language.
REPORTED = 2_000
#: Bytes of text whose windows a task counts before it sends them.
COUNTED_BYTES = 8_000_000

#: What ends a piece of text.  The mark in its place can't occur in UTF-8.
_ENDS, _MARK = re.compile(rb"[.,;:!?\x0A-\x0D]+"), b" \xff "


def _marked(texts: list[bytes]) -> bytes:
    """The texts in lower case, with a mark as a word of its own after every piece."""
    return _ENDS.sub(_MARK, b"\n".join([*texts, b""]).lower())


def _codes(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words in ``content``, marks included, and which of them are words."""
    codes = words_of([content]).codes
    return codes, codes != words_of([_MARK]).codes[0]


def _beginnings(content: bytes, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size up to ``longest``: where a phrase of it starts within a piece, and its code.

    Places count the words of ``content`` and the marks between them.
    """
    codes, is_word = _codes(content)
    at = np.flatnonzero(is_word)
    phrase = codes[at]
    codes, is_word = np.append(codes, U64(0)), np.append(is_word, False)
    for size in range(1, longest + 1):
        yield at, phrase
        on = is_word[at + size]
        at, phrase = at[on], phrase[on]
        phrase = pair(phrase, codes[at + size])


def phrase_keys(texts: list[bytes], longest: int) -> np.ndarray:
    """Codes of all phrases of up to ``longest`` words."""
    return np.concatenate([phrase for _, phrase in _beginnings(_marked(texts), longest)])


def count_windows(content: bytes, marks, longest: int) -> Rows:
    """Distinct windows of ``content`` without their padding, and their counts.

    Words that are too rare for any phrase share an empty window.
    """
    words = [*content.split(), b""]
    depth, key = np.zeros(len(words), np.int8), np.zeros(len(words), U64)
    for size, (at, phrase) in enumerate(_beginnings(content, longest), 1):
        if size == 1:
            starts = at
        often = (marks.reached(phrase) > 0) & (depth[at] == size - 1)
        depth[at[often]], key[at[often]] = size, phrase[often]
    _, first, times = np.unique(key[starts], return_index=True, return_counts=True)
    first = starts[first]
    windows = [b" ".join(words[i:i + size])
               for i, size in zip(first.tolist(), depth[first].tolist())]
    return {"window": pa.array(windows, pa.binary()), "n": times}


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """lang, words and f of every phrase with ``least`` occurrences; all words' f without words."""
    texts = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"),
                        text_of(docs).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(
        find_shared(texts, lambda raw: phrase_keys(raw, longest), (least,)))

    def task(parts: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
        held: dict[str, list[bytes]] = {}
        size = 0

        def settle() -> Iterator[Rows]:
            for lang, contents in held.items():
                rows = count_windows(b"".join(contents), shared.value, longest)
                yield rows | {"lang": [lang] * len(rows["n"])}

        for part in parts:
            langs = np.array(part.column("lang").to_pylist(), object)
            raw = part.column("text").to_pylist()
            for lang in set(langs):
                held.setdefault(lang, []).append(_marked([raw[i] for i in np.flatnonzero(langs == lang)]))
            size += sum(map(len, raw))
            if size >= COUNTED_BYTES:
                yield from settle()
                held, size = {}, 0
        yield from settle()

    names = [f"w{k + 1}" for k in range(longest)]
    windows = map_partitions(texts, task, "lang string, window string, n long").groupBy(
        "lang", "window").agg(F.sum("n").alias("n"))
    padded = windows.select("lang", "n", *[
        F.coalesce(F.get(F.split("window", " "), F.lit(k)), F.lit("")).alias(name)
        for k, name in enumerate(names)])
    # A row that sums over k word columns has the k lowest bits set.
    summed = padded.rollup("lang", *names).agg(F.sum("n").alias("f"), F.grouping_id().alias("summed"))
    size = F.lit(longest) - F.bit_count("summed")
    words = F.slice(F.array(*names), F.lit(1), size)
    phrases = summed.where(F.col("summed") < 2 ** longest).select("lang", words.alias("words"), "f")
    return phrases.where((F.size("words") == 0)
                         | (F.col("f") >= least) & (F.element_at("words", -1) != ""))


def score_phrases(counts: DataFrame) -> DataFrame:
    """lang, phrase, a, and l, r and score of the cut that ties its parts least.

    The score is a million times a * a / (l * r), rounded down, for the phrase's
    count a and those of its parts.  Phrases that mostly occur in a longer one are
    left out.
    """
    joined = lambda words: F.array_join(words, " ")
    known = counts.where(F.size("words") > 0).select("lang", joined("words").alias("phrase"), "f")
    found = counts.where(F.size("words") > 1).select(
        "lang", "words", joined("words").alias("phrase"), F.col("f").alias("a"))

    inside = found.where(F.size("words") > 2).select(
        "lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")).select(
        "lang", "a", "words", "size",
        F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("from")).groupBy(
        "lang", joined(F.slice("words", F.col("from"), F.col("size"))).alias("phrase")).agg(
        F.max("a").alias("around"))
    left = found.join(inside, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < COVERED * F.col("a")))

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    cuts = left.select("lang", "phrase", "a", "words", cut.alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
        joined(F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)),
                         ["lang", part])
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    cuts = cuts.withColumns({"above": exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"),
                             "below": exact("l") * exact("r")})
    score = F.expr("above div below")
    return cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("least")).select(
        "lang", "phrase", "a", "least.l", "least.r", "least.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in ``documents``, with counts and score."""
    counts = store(phrase_counts(read_table(spark, data_dir, "documents")), "phrase_counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = score_phrases(counts).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= REPORTED)
    totals = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                                            "a", "l", "r", "n", "score")
