"""Find benchmark passages in documents: an exact, prefix-filtered containment join.

A benchmark item is cut into windows of ten consecutive words.  To contain a
window, a text must contain every word of it, so one necessary word per window
is enough to find all candidates; words are ordered by how often the documents
use them and the rarest one is taken.  A document word that is some window's
necessary word proposes one position; the window must fit into the document
there (length and position bounds) and is then compared word by word.

The index of windows travels to the tasks in blocks of bounded size: a
benchmark of more than :data:`BLOCK_CHARS` characters is searched in several
passes, each over all documents.

Defined results for odd input: null and empty texts have no words and no hits;
an item without words has no windows; repeated items count once per distinct
id; repeated documents are judged row by row; empty tables give no hits or an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.arrow_tasks import map_texts
from riskweave.llm.tables import id_and_text, read_table
from riskweave.session import cut_lineage

#: Words per window; an item with fewer words is one window.
WINDOW = 10
#: Benchmark characters indexed at once.
BLOCK_CHARS = 8_000_000

#: A-Z to lower case; every other ASCII character but letters and digits to a space.
_FOLD = bytes((c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122
               else 32) for c in range(256))


def words_of(raw: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return raw.translate(_FOLD).split()


def windows_of(words: list[bytes], size: int = WINDOW) -> list[tuple[bytes, ...]]:
    if not words:
        return []
    return [tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]


def word_counts(docs: DataFrame, vocabulary: set[bytes]) -> Counter:
    """How often the documents use each word of ``vocabulary`` (bounded by its size)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        def count(batch):
            found = Counter()
            for raw in batch.column("text").to_pylist():
                found.update(filter(shared.value.__contains__, words_of(raw)))
            return {"word": list(found), "n": list(found.values())}
        return count

    counts = map_texts(docs.select("text"), make, "word binary, n long").groupBy("word")
    return Counter({bytes(r.word): r.n for r in counts.agg(F.sum("n").alias("n")).collect()})


def build_index(items: list[tuple[object, bytes]], counts: Counter) -> dict:
    """necessary word -> (its offset, window length) -> window text -> item ids."""
    index: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item_id, raw in items:
        for window in windows_of(words_of(raw)):
            offset = min(range(len(window)), key=lambda k: (counts[window[k]], window[k], k))
            index[window[offset]][offset, len(window)][b" ".join(window)].add(item_id)
    return {word: {at: dict(texts) for at, texts in places.items()}
            for word, places in index.items()}


def match(words: list[bytes], index: dict) -> tuple[list[tuple[int, int]], set]:
    """Word ranges of the document that equal a window, and the ids of their items."""
    ranges, items = [], set()
    for i in [i for i, word in enumerate(words) if word in index]:
        for (offset, length), texts in index[words[i]].items():
            start = i - offset
            if start < 0 or start + length > len(words):
                continue
            found = texts.get(b" ".join(words[start:start + length]))
            if found:
                ranges.append((start, start + length))
                items |= found
    return ranges, items


def _search(docs: DataFrame, index: dict, keep_text: bool) -> DataFrame:
    """Add one block's hits to ``ranges`` and ``items`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def make():
        def search(batch):
            rows = batch.to_pydict()
            for k, raw in enumerate(rows["text"]):
                words = words_of(raw)
                ranges, items = match(words, shared.value)
                rows["n_words"][k] = len(words)
                rows["ranges"][k] += [{"start": a, "stop": b} for a, b in ranges]
                rows["items"][k] = sorted({*rows["items"][k], *map(str, items)})
            return rows
        return search

    out = docs if keep_text else docs.drop("text")
    return map_texts(docs, make, ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                                           for f in out.schema))


#: Words inside any of the ranges, each counted once.
_COVERED = ("aggregate(array_sort(ranges), struct(0L AS n, 0 AS stop), (a, r) -> struct("
            "a.n + greatest(0, r.stop - greatest(r.start, a.stop)) AS n, "
            "greatest(a.stop, r.stop) AS stop), a -> a.n)")


def find_contamination(docs: DataFrame, benchmark: DataFrame,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per document: word count, hit words and ranges, and the items found in it."""
    bench = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = bench.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    texts = id_and_text(docs)
    found = texts.selectExpr("doc_id", "text", "0L AS n_words",
                             "cast(array() AS array<struct<start:int,stop:int>>) AS ranges",
                             "cast(array() AS array<string>) AS items")
    for k in range(blocks):
        part = bench.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        items = [(r.item_id, r.text.encode()) for r in part.collect()]
        counts = word_counts(texts, {word for _, raw in items for word in words_of(raw)})
        found = _search(found, build_index(items, counts), keep_text=k + 1 < blocks)
        if k + 1 < blocks:
            found = cut_lineage(found)
    return found.select("doc_id", "n_words", F.expr(_COVERED).alias("n_hit"),
                        "items", "ranges")


def documents_with_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whole text of ``documents`` searched for every window of ``benchmark``."""
    found = find_contamination(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
