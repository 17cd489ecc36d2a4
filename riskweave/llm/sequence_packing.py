"""Pack token ids of documents into training sequences of one length.

A document longer than a sequence is cut into full pieces and one shorter first
piece; nothing else is cut.  Pieces are placed one by one where the sum over all
gap sizes of the squared number of open sequences with that gap becomes
smallest.  So no gap size piles up, and most gaps meet a piece that fills them.
Pieces come largest first, and a new sequence is begun where none has room.

A task places the pieces it reads, largest first, and sends off the sequences
that are full.  What lies in the others, about a tenth, is placed again in larger
groups, each of a bounded number of tokens.  Only there may a gap remain.

Defined results for odd input: null and empty texts are the end token alone;
repeated rows are packed as documents of their own; an empty table gives an empty
result; special-token strings in a text are ordinary text; other columns are
ignored.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.arrow_tasks import Rows, map_groups, map_partitions
from riskweave.llm.byte_bpe import PATTERN, byte_characters, vocabulary_file
from riskweave.llm.tables import id_and_text, read_table, store

VOCABULARY = "byte_bpe_50k.json"
#: Tokens of a sequence, and the id that ends every document.
CAPACITY, END = 1024, 2
#: Tokens that a task gathers before it places them, and tokens of a later group.
GATHERED = 8_000_000
#: Full sequences that a task sends off at once.
SENT = 2_048


@lru_cache(maxsize=2)
def load(content: bytes) -> tiktoken.Encoding:
    """Encoder of a vocabulary file whose ids are in the order of its merges."""
    byte_of = {shown: byte for byte, shown in enumerate(byte_characters())}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank
             for token, rank in json.loads(content)["model"]["vocab"].items()
             if all(shown in byte_of for shown in token)}
    special = {token["content"].encode() for token in json.loads(content)["added_tokens"]}
    return tiktoken.Encoding("documents", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
        token: rank for token, rank in ranks.items() if token not in special})


def cut(doc_ids: pa.Array, ids: list[np.ndarray], capacity: int) -> pa.Table:
    """Pieces of whole documents: all but a document's first hold ``capacity`` tokens."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    pieces = -(-sizes // capacity)
    doc = np.repeat(np.arange(len(ids)), pieces)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = sizes - (pieces - 1) * capacity
    start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
    ends = np.cumsum(np.where(piece == 0, first[doc], capacity))
    listed = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32),
                                      pa.array(np.concatenate(ids).astype(np.int32)))
    return pa.table({"doc_id": doc_ids.take(pa.array(doc)), "piece": piece.astype(np.int32),
                     "start": start, "ids": listed})


def place(sizes: np.ndarray, capacity: int) -> tuple[list[list[int]], list[list[int]]]:
    """Put items into sequences, largest first: the full sequences, and those with a gap."""
    open_count = np.zeros(capacity + 1, np.int64)
    waiting: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    full = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if size == capacity:
            full.append([item])
            continue
        # How the sum of squares changes, for every gap with room for the item.
        room = np.flatnonzero(open_count[size:capacity])
        if len(room):
            change = 2 * (open_count[room] - open_count[size + room] + 1) - (room == 0)
            gap = size + int(room[change.argmin()])
            sequence = waiting[gap].pop()
            open_count[gap] -= 1
        else:
            gap, sequence = capacity, []
        sequence.append(item)
        if gap == size:
            full.append(sequence)
        else:
            waiting[gap - size].append(sequence)
            open_count[gap - size] += 1
    return full, [sequence for same in waiting for sequence in same]


def place_all(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Put items into few sequences: what shares one with a gap is placed again while that helps."""
    done, gaps = place(sizes, capacity)
    while gaps:
        left = np.array([item for sequence in gaps for item in sequence])
        full, again = place(sizes[left], capacity)
        if len(full) + len(again) >= len(gaps):
            break
        done += [left[sequence].tolist() for sequence in full]
        gaps = [left[sequence].tolist() for sequence in again]
    return done + gaps


def _placed(pieces: pa.Table, sequences: list[list[int]], first: int, step: int = 1) -> Rows:
    """The rows of ``sequences`` with their sequence's number and their place in it."""
    rows = np.array([item for sequence in sequences for item in sequence], np.int64)
    held = np.fromiter(map(len, sequences), np.int64, len(sequences))
    chosen = pieces.take(pa.array(rows)).combine_chunks()
    sizes = pc.list_value_length(chosen.column("ids")).to_numpy().astype(np.int64)
    before = np.cumsum(sizes) - sizes
    begins = before[np.cumsum(held) - held]
    columns = {name: chosen.column(name).combine_chunks() for name in ("doc_id", "piece", "start",
                                                                       "ids")}
    return columns | {"sequence_id": np.repeat(first + step * np.arange(len(held)), held),
                      "offset": before - np.repeat(begins, held)}


def pack(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """One row per piece: doc_id, piece, start, ids, sequence_id and offset in the sequence."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    gathered = GATHERED

    def task(parts: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
        encoder, held, size = load(shared.value), [], 0
        number = TaskContext.get().partitionId() << 32

        def settle() -> Iterator[Rows]:
            nonlocal held, size, number
            pieces = pa.concat_tables(held)
            full, gaps = place(pc.list_value_length(pieces.column("ids")).to_numpy(), capacity)
            for i in range(0, len(full), SENT):
                yield _placed(pieces, full[i:i + SENT], number + i)
            number += len(full)
            held = [pieces.take(pa.array([i for sequence in gaps for i in sequence], pa.int64()))]
            size = pc.sum(pc.list_value_length(held[0].column("ids"))).as_py() or 0

        for part in parts:
            ids = [np.append(encoder.encode_to_numpy(raw.decode()), np.uint32(end))
                   for raw in part.column("text").to_pylist()]
            held.append(cut(part.column("doc_id"), ids, capacity))
            size += sum(map(len, ids))
            if size >= gathered:
                yield from settle()
        if held:
            yield from settle()
            none = pa.nulls(len(held[0]))
            yield {name: held[0].column(name).combine_chunks() for name in held[0].column_names} | {
                "sequence_id": none, "offset": none}

    texts = id_and_text(docs)
    schema = (f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, piece int, start long, "
              "ids array<int>, sequence_id long, offset long")
    packed = store(map_partitions(texts, task, schema), "packed_pieces")
    left = packed.where("sequence_id IS NULL")
    groups = 1 + (left.agg(F.sum(F.size("ids"))).first()[0] or 0) // gathered

    def finish(pieces: pa.Table) -> Rows:
        group = pieces.column("group")[0].as_py()
        sizes = pc.list_value_length(pieces.column("ids")).to_numpy()
        return _placed(pieces, place_all(sizes, capacity), -1 - group, -groups)

    dealt = left.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return packed.where("sequence_id IS NOT NULL").unionByName(
        map_groups(dealt, "group", finish, schema))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every whole text of ``documents``; each piece with a checksum of its ids."""
    packed = pack(read_table(spark, data_dir, "documents"), vocabulary_file(name=VOCABULARY))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = memoryview(ids.flatten().to_numpy().astype("<u4")).cast("B")
            ends = 4 * np.cumsum([0, *pc.list_value_length(ids).to_pylist()])
            crc = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
            sizes = pc.list_value_length(ids).cast(pa.int64())
            rest = batch.drop_columns(["ids"])
            yield rest.append_column("length", sizes).append_column(
                "ids_crc32", pa.array(crc, pa.int64()))

    kind = packed.schema["doc_id"].dataType.simpleString()
    done = packed.mapInArrow(sums, f"doc_id {kind}, piece int, start long, sequence_id long, "
                                   "offset long, length long, ids_crc32 long")
    return done.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
