"""Periodic runs, phrases and packed sequences against plain versions."""

import random
import re
from collections import Counter, defaultdict

import pytest
from made_up import DOCS, ODD, documents, prose

from riskweave.llm import byte_bpe, collocations, periodic_runs, sequence_packing
from riskweave.llm.word_codes import words_of


def _plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run, tried period by period; a shorter period of the same words wins."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(6, 4 * period):
                inner = words[start:start + length]
                if not any(inner[p:] == inner[:-p] for p in range(1, period)):
                    runs[start, period] = (start, length, period)
            i += i == start
    return sorted(runs.values(), key=lambda run: (run[0], run[2]))


def test_runs_match_a_plain_search():
    draw = random.Random(5)
    texts = []
    for _ in range(600):
        words: list[str] = []
        while len(words) < draw.randint(0, 80):
            block = [str(draw.randint(0, 3)) for _ in range(draw.randint(1, 9))]
            words += (block * draw.randint(1, 8))[:draw.randint(1, 50)]
        texts.append(words)
    joined = words_of([" ".join(words).encode() for words in texts])
    found = periodic_runs.find_runs(joined.codes, joined.text).tolist()
    expected = [[start + int(first), length, period] for words, first in zip(texts, joined.first)
                for start, length, period in _plain_runs(words)]
    assert len(expected) > 500 and found == expected


def test_runs_are_cut_to_one_period(spark):
    loop = "one two three " * 5 + "one"
    texts = [*ODD, f"start {loop} end", "no " * 5, "no " * 6, f"{'x ' * 9}{'y z ' * 9}"]
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) < 1_000:
            assert [tuple(run) for run in rows[k].runs] == _plain_runs(words)
        assert rows[k].n_words == len(words)
    assert rows[len(ODD)].collapsed == "start one two three end"
    assert [rows[k].collapsed for k in range(len(ODD) + 1, len(texts))] == ["no " * 4 + "no", "no", "x y z"]


def test_strongest_run_and_digests(spark):
    # Three exact periods and a half win over a longer run of fewer; equal ones go by place.
    texts = ["a b " * 4 + "a " + "- " + "c d " * 4 + "c", None]
    rows = {r.doc_id: r for r in
            periodic_runs.summarize_runs(documents(spark, texts, False)).collect()}
    assert (rows[0].n_runs, rows[0].start, rows[0].period, rows[0].exponent_milli) == (2, 0, 2, 4500)
    assert (rows[1].n_runs, rows[1].start, rows[1].exponent_milli) == (0, None, None)
    assert len(rows[1].runs_sha256) == len(rows[1].collapsed_sha256) == 64


def _plain_phrases(rows: list[tuple[str | None, str | None]]) -> set[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3)
                                         for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        phrases = {p for p in f if len(p) > 1 and f[p] >= 10}
        covered = {part for p in phrases if len(p) == 3 for part in (p[:2], p[1:])
                   if 100 * f[p] >= 50 * f[part]}
        for p in phrases - covered:
            score, _, left, rest = min((10**6 * f[p]**2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                       for k in range(1, len(p)))
            found.add((lang, " ".join(p), f[p], left, rest, score))
    return found


def test_phrases_match_a_plain_count(spark):
    draw = random.Random(9)
    words = ["New", "new", "york", "city", "is", "é", "\x00", "中文", "a,b", "x."]
    rows = [(draw.choice(["en", "de", None]), " ".join(draw.choices(words, k=draw.randint(0, 60))))
            for _ in range(150)]
    rows += [("en", text) for text in ODD] + rows[:3]
    docs = spark.createDataFrame([(i, text, lang, 0.5, "mine", "mine")
                                  for i, (lang, text) in enumerate(rows)], DOCS)
    counts = collocations.phrase_counts(docs)
    scored = collocations.score_phrases(counts)
    expected = _plain_phrases(rows)
    assert len(expected) > 100 and {tuple(r) for r in scored.collect()} == expected
    totals = {r.lang: r.f for r in counts.where("size(words) = 0").collect()}
    assert sum(totals.values()) == sum(len(re.findall(r"[^\x20\x09-\x0D.,;:!?]+", text or ""))
                                       for _, text in rows)


def test_packed_sequences_hold_all_tokens_once(spark):
    vocabulary = byte_bpe.vocabulary_file(name=sequence_packing.VOCABULARY)
    texts = [*ODD, "<|endoftext|>", *[prose(k, 3 + 7 * k) for k in range(60)]]
    docs = documents(spark, texts)
    pieces = sequence_packing.pack(docs, vocabulary, capacity=256).collect()
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append(piece)
    for held in sequences.values():
        held.sort(key=lambda piece: piece.offset)
        assert [p.offset for p in held] == [sum(len(q.ids) for q in held[:i]) for i in range(len(held))]
        assert sum(len(p.ids) for p in held) <= 256
    tokens = sum(len(piece.ids) for piece in pieces)
    assert -(-tokens // 256) <= len(sequences) <= 1 + 1.01 * tokens / 256

    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(vocabulary.decode())
    plain.encode_special_tokens = True
    for k, text in enumerate(texts[1:], 1):
        mine = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.piece)
        assert [i for p in mine for i in p.ids] == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in mine] == [sum(len(q.ids) for q in mine[:i]) for i in range(len(mine))]
        assert all(len(p.ids) == 256 for p in mine[1:])
    assert [(p.piece, list(p.ids)) for p in pieces if p.doc_id == 0] == [(0, [2])] * 2


@pytest.mark.parametrize("work", [
    periodic_runs.summarize_runs, collocations.phrase_counts,
    lambda docs: sequence_packing.pack(docs, byte_bpe.vocabulary_file(name=sequence_packing.VOCABULARY))])
def test_no_rows_give_no_rows(spark, work):
    assert work(spark.createDataFrame([], DOCS)).count() == 0
