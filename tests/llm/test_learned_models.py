"""Models learned from stored documents on those they have not seen, and odd rows."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from canvass.llm import language_id, language_model, toxicity

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark):
    found = language_id.document_languages(spark, DATA).join(spark.read.parquet(f"{DATA}/documents.parquet"), "doc_id")
    right = found.filter("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98


def test_languages_of_odd_rows(documents):
    model = language_id.LanguageModel.fit(["one"], np.ones((1, language_id.FEATURES)))
    rows = documents([(1, None), (2, ""), (3, "12 ²!"), (4, "word"), (4, "word")])
    found = language_id.identify_languages(rows, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "one", "one"]
    unlearned = language_id.fit_languages(rows)  # no row has a language
    assert {r.lang_pred for r in language_id.identify_languages(rows, unlearned).collect()} == {"und"}


def test_labelled_documents_are_those_with_the_smallest_hashes(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 == 0, "rare").otherwise("frequent").alias("lang"))
    for wanted in (7, 300):
        found = {tuple(r) for r in language_id.pick_labelled(rows, wanted).collect()}
        ranked = rows.orderBy(F.xxhash64("doc_id")).collect()
        assert found == {(lang, i) for lang in ("rare", "frequent") for i in [r.doc_id for r in ranked if r.lang == lang][:wanted]}


def test_codewords_differ():
    for n in (2, 3, 6, 7, 40):
        code = language_id.codewords(n)
        assert len({tuple(row) for row in code}) == n


def test_toxicity_of_held_out_documents(spark):
    found = toxicity.document_toxicity(spark, DATA).join(spark.read.parquet(f"{DATA}/labels.parquet"), "doc_id")
    right = found.filter("held_out and toxic is not null").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")))
    assert right.first()[0] > 0.95


def test_disguised_words_are_restored():
    """The sentences are made up to train the character model."""
    text = "you idiot you stupid moron it is trash and the dog sat on the mat " * 9
    counts = np.zeros((28, 28, 28))
    symbols = [0, 0, *(toxicity._symbol(c) if c != " " else 0 for c in text)]
    np.add.at(counts, (symbols[:-2], symbols[1:-1], symbols[2:]), 1)
    restorer = toxicity.Restorer.from_counts(counts)
    written = ["1d10t", "!diot", "i.d.i.o.t", "iiidiot", "$tup1d", "m0r0n", "tr@sh", "dog", "mat!!!"]
    assert [restorer.word(w) for w in written] == ["idiot"] * 4 + ["stupid", "moron", "trash", "dog", "mat"]
    model = toxicity.ToxicityModel(restorer, {"idiot": 0.9}, 0.1)
    assert model.found("you i d 1 o t !") == {"idiot"} and model.found("") == set()


def test_disguised_words_with_accents_are_restored(documents):
    """The sentences are made up to train the character model."""
    counts = toxicity.character_counts(documents([(1, "du blödmann was für ein müll " * 9), (2, "eres un estúpido y un imbécil " * 9)]))
    assert counts[2, 12, 27] == 9 and counts[12, 27, 4] == 9 and counts[27, 27].sum() == 0
    restorer = toxicity.Restorer.from_counts(counts)
    written = ["blödm4nn", "bl.ö.d.m.a.n.n", "estúp1do", "1mbéc1l", "mü11", "für"]
    assert [restorer.word(w) for w in written] == ["blödmann", "blödmann", "estúpido", "imbécil", "müll", "für"]


def test_language_model_counts_and_order(documents):
    rows = [(0, "A b a"), (1, "a  B\nc"), (2, None), (3, ""), (4, "new b"), (5, "a b " * 500)]
    found = {r.doc_id: r for r in language_model.score_texts(documents(rows), F.col("doc_id") == 4).collect()}
    tokens = {i: [*re.findall(r"\S+", (t or "").lower()), None] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if i != 4 for w in ws)
    n, v = counts.total(), len(counts)
    for i, ws in tokens.items():
        assert (found[i].n_tokens, found[i].train_tokens) == (len(ws), n)
        assert found[i].n_known == sum(w in counts for w in ws)
        assert math.isclose(found[i].base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws))
    assert found[5].score > found[5].base_score
    assert language_model.score_texts(documents([]), F.lit(False)).isEmpty()


def _ngram_model(texts):
    """Chances of words after contexts by plain recursion over counted n-grams."""
    counts, contexts = Counter(), Counter()
    for words in texts:
        history = [None, *words]
        for i, word in enumerate(words):
            for n in range(min(i + 1, 2) + 1):
                context = tuple(history[i + 1 - n : i + 1])
                counts[context, word] += 1
                contexts[context] += 1
    once = sum(n == 1 for (context, _), n in counts.items() if not context)
    new = (once + 1) / (contexts[()] + 2)

    def chance(context, word):
        if not context:
            return (1 - new) * counts[(), word] / contexts[()] if counts[(), word] else new
        weight = language_model.BACKOFF_WEIGHTS[len(context) - 1]
        return (counts[context, word] + weight * chance(context[1:], word)) / (contexts[context] + weight)

    return chance, [c for c in contexts if c], {word for context, word in counts if not context}


def test_language_model_equals_plain_recursion(documents):
    random.seed(3)
    rows = [(i, " ".join(random.choices("abcde", k=random.randrange(0, 30)))) for i in range(60)]
    rows += [(60, "a b a b new c"), (61, None), (None, "a b a b a b")]
    held = F.col("doc_id") >= 50
    found = {r.doc_id: r for r in language_model.score_texts(documents(rows), held).collect()}
    texts = {i: [*(text or "").split(), None] for i, text in rows}
    chance, contexts, known = _ngram_model([words for i, words in texts.items() if i is None or i < 50])
    for i, words in texts.items():
        history = [None, *words]
        plain = sum(math.log10(chance(tuple(history[max(0, k - 1) : k + 1]), word)) for k, word in enumerate(words))
        assert math.isclose(found[i].score, plain) and found[i].held_out == (i is not None and i >= 50)
    for context in contexts:  # all known words, and one that is new
        assert math.isclose(sum(chance(context, word) for word in known | {"new"}), 1)
