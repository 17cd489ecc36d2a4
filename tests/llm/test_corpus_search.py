"""Repeated passages, similar sets, benchmark text and tokens against plain versions."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from made_up import ODD, documents, prose

import corpus_pipeline
from riskweave.llm import byte_bpe, decontaminate, ngram_join, repeated_passages


def test_repeated_passages_match_a_plain_count(spark):
    shared, line = prose(50, 60), prose(51, 35)
    texts = [*ODD, f"{prose(52, 40)} {shared} {prose(53, 10)}", f"{shared} {prose(54, 70)}", line,
             f"x {line}", prose(55, 34), prose(55, 34), "same " * 36, "a b " * 40,
             f"{line} {prose(56, 5)} {line}"]
    removed = repeated_passages.remove_repeated(documents(spark, texts, False))
    got = {r.doc_id: r for r in removed.collect()}
    split = [(text or "").encode().split() for text in texts]
    starts = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    for k, words in enumerate(split):
        gone = {i + j for i in range(len(words) - 34) if starts[tuple(words[i:i + 35])] > 1
                for j in range(35)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert (got[k].n_words, got[k].n_removed, got[k].kept) == (len(words), len(gone), kept)


def test_repeated_rows_lose_their_long_passages(spark):
    rows = repeated_passages.remove_repeated(documents(spark, [prose(1, 50), prose(2, 50)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(0, 50), (0, 50), (1, 0)]


def _near_copies(seed: int, n_words: int, copies: int) -> list[str]:
    """A text and copies of it with one to several words changed."""
    draw = random.Random(seed)
    base = prose(seed, n_words).split()
    texts = [" ".join(base)]
    for k in range(copies):
        words = list(base)
        for place in draw.sample(range(n_words), 1 + k % 7):
            words[place] = f"new{k}x{place}"
        texts.append(" ".join(words))
    return texts


def _plain_groups(texts: list[str | None], size: int, percent: int) -> tuple[list[int], list[int]]:
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}
                    if words else set())
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_similar_sets_are_grouped_as_by_comparing_all_pairs(spark, size, percent):
    texts = [*ODD, "WORD", "one two three", "One two THREE", "one two"]
    texts += _near_copies(5, 120, 40) + _near_copies(6, 60, 20) + [prose(9, 90)] * 3
    rows = ngram_join.group_similar(documents(spark, texts), size, percent).collect()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert len(rows) == len(texts) + 1
    assert [got[i] for i in range(len(texts))] == list(zip(*_plain_groups(texts, size, percent)))


def test_meetings_cut_into_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TASK_GRAMS", 500)
    texts = _near_copies(8, 100, 50)
    rows = ngram_join.group_similar(documents(spark, texts, False)).collect()
    assert [r.component_id for r in sorted(rows)] == _plain_groups(texts, 4, 85)[1]


def test_bounds_from_counted_sets_agree_with_counting(monkeypatch):
    draw = np.random.default_rng(3)
    base = np.arange(200, dtype=np.uint64)
    sets = [np.sort(draw.permutation(base)[:n]) for n in draw.integers(150, 200, 60)]
    sizes = np.array([len(s) for s in sets])
    links = {}
    for references in (0, 32):
        monkeypatch.setattr(ngram_join, "REFERENCES", references)
        met = ngram_join._Sets(np.arange(60), sizes, sets)
        links[references] = [(int(a), int(b)) for a, b in met.links(80)]
    assert links[0] == links[32] and links[0]


def test_benchmark_windows_match_a_plain_search(spark):
    item, short = prose(70, 25), "Only FIVE words, of-it"
    texts = [*ODD, f"{prose(71, 30)} {' '.join(item.split()[3:15])} {prose(72, 9)}", item.upper(),
             f"so: {short}!", "only five words of", " ".join(item.split()[:9]), item + " " + item]
    items = [(1, item), (2, short), (2, short), (3, None), (4, " .,"), (11, item)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {w: {str(i) for i, t in items if t and w in decontaminate.windows_of(
        decontaminate.words_of(t.encode()))} for _, text in items if text
        for w in decontaminate.windows_of(decontaminate.words_of(text.encode()))}
    for block in (decontaminate.BLOCK_CHARS, 100):
        found = decontaminate.find_contamination(documents(spark, texts), bench, block).collect()
        got = {r.doc_id: r for r in found}
        for k, text in enumerate(texts):
            words, hit, ids = decontaminate.words_of((text or "").encode()), set(), set()
            for window, names in windows.items():
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i:i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        ids |= names
            assert (got[k].n_words, got[k].n_hit, got[k]["items"]) == (len(words), len(hit), sorted(ids))


def test_tokens_equal_those_of_another_encoder_and_decode_to_the_text(spark):
    import tiktoken
    content = byte_bpe.vocabulary_file()
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                              mergeable_ranks=byte_bpe.read_ranks(content))
    texts = [*ODD, "It's  12 o'clock\n\n <|endoftext|>", "aaaaaaaaaaaaa ======= \t\t x"]
    encoded = byte_bpe.encode(documents(spark, texts), content, offsets=True)
    got = {r.doc_id: r for r in byte_bpe.decode(encoded, content).collect()}
    for i, text in enumerate(texts):
        row = got[i]
        assert row.ids == other.encode_ordinary(text or "")
        assert bytes(row.decoded).decode() == (text or "")
        assert all(a < b for a, b in zip(row.starts, row.ends))
        assert not text or row.ends[-1] == len(text)
    bpe = byte_bpe.load(content)
    assert list(bpe.decode_stream(bpe.encode("\U0001F600")))[-1] == "\U0001F600"


def test_empty_tables_stay_empty(spark):
    none = documents(spark, ["x"]).limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert repeated_passages.remove_repeated(none).count() == 0
    assert ngram_join.group_similar(none).count() == 0
    assert decontaminate.find_contamination(none, bench).count() == 0
    assert byte_bpe.encode(none, byte_bpe.vocabulary_file()).count() == 0


def test_encoded_corpus_decodes_to_its_texts(spark):
    encoded = corpus_pipeline.encode_texts(spark, documents(spark, ODD), "")
    assert {r.doc_id: r.decoded for r in encoded.collect()} == {
        i: text or "" for i, text in enumerate(ODD)}
