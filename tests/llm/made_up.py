"""Made-up rows that the tests of the text operators share."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, score double, words string, ranges string"
LABELS = "doc_id long, quality int, toxic int"


def prose(seed: int, n_words: int, vocabulary: int = 400) -> str:
    """Random words of random letters: the same for the same seed."""
    names = random.Random(7)
    words = ["".join(names.choices("aeiounrstlm", k=names.randint(2, 8))) for _ in range(vocabulary)]
    return " ".join(random.Random(seed).choices(words, k=n_words))


#: Null, empty and blank texts, one very long word, a very long text, and
#: characters of one to four bytes.
ODD = [None, "", " \t\n ", "word", "x" * 20_000, prose(1, 20_000), "é ñ 中文 \U0001F600 ß\x00 a b"]


def documents(spark, texts: list[str | None], repeat_first: bool = True):
    """One row per text, an exact repeat of the first row, and columns with clashing names."""
    rows = [(i, text, "en", 0.5, "mine", "mine") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1] * repeat_first, DOCS)
