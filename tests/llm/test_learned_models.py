"""Toxicity and perplexity models: held-out accuracy and defined odd cases."""

import random

import numpy as np
from made_up import LABELS, ODD, documents, prose

from riskweave.llm import toxicity


def _labelled(spark, texts, quality, toxic):
    rows = [(i, q, t) for i, (q, t) in enumerate(zip(quality, toxic))]
    return documents(spark, texts), spark.createDataFrame([*rows, (10**6, None, None)], LABELS)


def test_insults_learned_from_labels_mark_unseen_texts(spark):
    # Made up: two invented insults mark the toxic texts.
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [prose(i, 60) + (f". You are a {'blorgo'}, a zwickfel! {prose(i + 999, 5)}" if bad else "")
             for i, bad in enumerate(toxic)]
    docs, labels = _labelled(spark, texts, [1] * 400, map(int, toxic))
    grammar = toxicity.fit(docs, labels.where(~toxicity.is_held_out(labels.doc_id)))
    scored = toxicity.match_clauses(docs.select("doc_id", "text"), grammar)
    rows = scored.withColumn("held", toxicity.is_held_out(scored.doc_id)).where("held").collect()
    right = [(r.score >= toxicity.CUT) == toxic[r.doc_id] for r in rows]
    assert len(right) > 60 and np.mean(right) > 0.97


def test_grammar_weighs_clauses():
    grammar = toxicity.Grammar({"idiot$": 2.0})
    weight = lambda text: grammar.matched(text)[0]
    assert weight("you are an idiot") > weight("an idiot") > weight("he is not an idiot") / 1.5
    assert weight("she said idiot") < weight("idiot")
    assert weight("you. idiot") == weight("idiot")
    assert weight("they will kill you") == 1.5 * toxicity.THREAT_WEIGHT
    assert weight("kill the lights") == weight("") == 0


def test_threats_count_wherever_their_target_stands():
    # Made up: the same threat in four languages.
    grammar = toxicity.Grammar({"idiot$": 2.0})
    for text in ("I will kill you", "je vais te tuer", "ich werde dich töten", "te voy a matar",
                 "voy a matarte", "wir schlagen euch"):
        assert grammar.matched(text) == (1.5 * toxicity.THREAT_WEIGHT, 1), text
    assert grammar.matched("I will not kill you")[0] < grammar.matched("I will kill you")[0]
    assert grammar.matched("kill the lights. you can")[0] == 0
    assert grammar.matched("kill the idiot") == (2.0 + toxicity.THREAT_WEIGHT, 2)


def test_no_labels_score_zero(spark):
    docs, labels = _labelled(spark, ODD, [None] * 7, [None] * 7)
    scored = toxicity.match_clauses(docs.select("doc_id", "text"), toxicity.fit(docs, labels))
    assert {r.score for r in scored.collect()} == {0.0}
