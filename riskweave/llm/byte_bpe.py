"""Byte-level BPE encoding and decoding of whole texts.

A vocabulary file lists tokens (base64 of their bytes) with ranks.  A text is
cut into pieces by a split pattern; a piece's bytes are written as printable
characters, one per byte, and merged by the tokenizers library.  Pieces recur
heavily, so each task keeps the ids of the pieces it has met, up to a bound.
Decoding looks the ids' bytes up and joins them; a character whose bytes are
split over tokens comes back whole once its last token is there.

Defined results for odd input: null and empty texts give no tokens and decode
to the empty text; repeated rows are encoded alike; an empty table gives an
empty result; special-token strings in a text are ordinary text; other columns
are ignored.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from riskweave.llm.arrow_tasks import map_texts
from riskweave.llm.tables import id_and_text, read_table
from riskweave.session import ship_package

#: Split pattern of the rank files.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Pieces whose ids a task remembers.
REMEMBERED = 300_000
#: Rows decoded at once.
DECODE_ROWS = 512


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes get the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def read_ranks(content: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Sequences:
    """Many short sequences in one array, to be joined in any order."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.ends = values, np.cumsum(sizes)
        self.sizes = np.asarray(sizes, np.int64)

    def join(self, which: np.ndarray) -> np.ndarray:
        """Values of the sequences ``which``, one after the other."""
        sizes = self.sizes[which]
        shift = self.ends[which] - np.cumsum(sizes)
        return self.values[np.arange(sizes.sum()) + np.repeat(shift, sizes)]


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, content: bytes, pattern: str = PATTERN):
        ranks = read_ranks(content)
        self._token_bytes = {rank: token for token, rank in ranks.items()}
        by_id = [self._token_bytes.get(i, b"") for i in range(max(self._token_bytes) + 1)]
        self.tokens = Sequences(np.frombuffer(b"".join(by_id), np.uint8),
                                np.fromiter(map(len, by_id), np.int64, len(by_id)))
        self._split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")
                                    .replace(r"\S", r"\P{White_Space}"))
        table = dict(enumerate(byte_characters()))
        shown = lambda token: token.decode("latin-1").translate(table)
        # Every way to cut a token into two tokens is a merge, at the token's own rank.
        merges = [(shown(token[:i]), shown(token[i:]))
                  for token in sorted(ranks, key=ranks.get) for i in range(1, len(token))
                  if token[:i] in ranks and token[i:] in ranks]
        self._bpe = Tokenizer(models.BPE({shown(t): r for t, r in ranks.items()}, merges,
                                         ignore_merges=True))
        self._bpe.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._pieces = Sequences(np.empty(0, np.int32), np.empty(0, np.int64))

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before and keep their ids."""
        new = sorted(pieces.difference(self._known))
        if len(self._known) + len(new) > REMEMBERED:
            self._forget()
            new = sorted(pieces)
        if new:
            ids = [e.ids for e in self._bpe.encode_batch(new, add_special_tokens=False)]
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            old = self._pieces
            self._pieces = Sequences(
                np.concatenate([old.values, np.fromiter(chain.from_iterable(ids), np.int32)]),
                np.concatenate([old.sizes, np.fromiter(map(len, ids), np.int64, len(ids))]))

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of ids of each."""
        split = [self._split.findall(text) for text in texts]
        pieces = list(chain.from_iterable(split))
        self._learn(set(pieces))
        which = np.fromiter(map(self._known.__getitem__, pieces), np.int64, len(pieces))
        ends = np.cumsum(np.concatenate([[0], self._pieces.sizes[which]]))
        cuts = np.cumsum([0, *map(len, split)])
        return self._pieces.join(which), np.diff(ends[cuts])

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0].tolist()

    def offsets(self, text: bytes, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character and end (exclusive) of each token in the text.

        Tokens that share a split character both cover it.
        """
        starts_char = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
        char = np.cumsum(starts_char) - 1
        sizes = self.tokens.sizes[ids]
        ends = np.cumsum(sizes)
        return char[ends - sizes], char[ends - 1] + 1

    def decode(self, ids: Iterable[int]) -> bytes:
        return self.tokens.join(np.fromiter(ids, np.int64)).tobytes()

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of each token in turn; a split character comes with its last token."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            yield decoder.decode(self._token_bytes[i])
        if rest := decoder.decode(b"", final=True):
            yield rest


@lru_cache(maxsize=2)
def load(content: bytes) -> ByteBpe:
    """One encoder per worker process and vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteBpe(content)


def vocabulary_file(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """Content of a rank file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode(docs: DataFrame, vocabulary: bytes, offsets: bool = False) -> DataFrame:
    """doc_id and token ids of every text; with ``offsets`` each token's characters too."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        bpe = load(shared.value)

        def work(batch):
            texts = batch.column("text").to_pylist()
            ids, sizes = bpe.encode_all([raw.decode() for raw in texts])
            ends = np.cumsum(sizes)
            cuts = np.concatenate([[0], ends]).astype(np.int32)
            listed = lambda values: pa.ListArray.from_arrays(cuts, pa.array(values, pa.int32()))
            out = {"doc_id": batch.column("doc_id"), "ids": listed(ids)}
            if offsets:
                spans = [bpe.offsets(raw, ids[end - n:end]) if n else (ids[:0], ids[:0])
                         for raw, n, end in zip(texts, sizes, ends)]
                out |= {"starts": listed(np.concatenate([s for s, _ in spans])),
                        "ends": listed(np.concatenate([e for _, e in spans]))}
            return out
        return work

    texts = id_and_text(docs)
    more = ", starts array<int>, ends array<int>" if offsets else ""
    return map_texts(texts, make, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, "
                                  f"ids array<int>{more}")


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for."""
    spark = encoded.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(batches):
        bpe = load(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, DECODE_ROWS):
                part = batch.slice(start, DECODE_ROWS)
                ids = part.column("ids")
                flat = ids.flatten().to_numpy()
                ends = np.cumsum(np.concatenate([[0], bpe.tokens.sizes[flat]]))
                cuts = ends[np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_numpy()])]
                texts = pa.Array.from_buffers(pa.binary(), len(part), [
                    None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(bpe.tokens.join(flat))])
                yield part.append_column("decoded", texts)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, decoded binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every whole text of ``documents``, decode the ids, and sum up both."""
    vocabulary = vocabulary_file()
    done = decode(encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
