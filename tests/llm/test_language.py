import itertools

import numpy as np
from pyspark.sql import functions as F

from shopcast.llm.language import (LanguageModel, fit_language_model, forward_backward, identify_languages, label_words)

TEXTS = {"en": "the house and the garden of my friend were quiet that morning when we came with our things",
         "de": "das haus und der garten von meinem freund waren still an dem morgen als wir mit sachen kamen",
         "es": "la casa y el jardín de mi amigo estaban tranquilos esa mañana cuando llegamos con las cosas"}


def test_probabilities_match_all_paths():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1])
    scores, moves, start = rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), rng.normal(size=3)
    shares, logs, moved = forward_backward(scores, moves, start, lengths, pairs=True)
    at, expected_moves = 0, np.zeros((3, 3))
    for length, log in zip(lengths, logs):
        own, total, pairs = np.zeros((length, 3)), 0.0, np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=int(length)):
            value = sum(scores[at + i, label] for i, label in enumerate(path))
            value += start[path[0]] if path else 0
            weight = np.exp(value + sum(moves[a, b] for a, b in zip(path, path[1:])))
            total += weight
            own[range(length), path] += weight
            for a, b in zip(path, path[1:]):
                pairs[a, b] += weight
        assert np.allclose(shares[at:at + length], own / total)
        assert np.isclose(log, np.log(total))
        expected_moves += pairs / total
        at += length
    assert np.allclose(moved, expected_moves)


def mixed_words(language, seed):
    words = TEXTS[language].split()
    return " ".join(np.random.default_rng(seed).choice(words, 30))


def test_documents_and_code_switched_words(spark):
    rows = [(i, mixed_words(lang, i), lang, "x") for i, lang in enumerate(itertools.islice(itertools.cycle(TEXTS), 150))]
    rows += [(200, None, "en", None), (201, "", None, None), (202, "12 !? 漢", None, None), (203, "12 !? ½ ² ①", "de", None),
             (None, mixed_words("de", 1), None, None), (204, "jardín casa " * 20_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    model = fit_language_model(docs, F.col("doc_id") % 5 != 1)
    got = identify_languages(docs, model).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: (r.lang_pred, r.lang_score) for r in got}
    assert all(found[i][0] == lang for i, _, lang, _ in rows[:150])
    assert [found[i] for i in (200, 201, 203)] == [("und", 0.0)] * 3
    assert (found[None][0], found[204][0]) == ("de", "es") and found[202][0] in TEXTS
    assert all(0 <= score <= 1 for _, score in found.values())
    switched = docs.limit(1).select(F.lit(1).cast("long").alias("doc_id"), F.lit(
        "the garden and the house were quiet und der garten von meinem freund waren still").alias("text"))
    words = [r.lang for r in label_words(switched, model).orderBy("position").collect()]
    assert words == ["en"] * 7 + ["de"] * 8
    assert label_words(docs.where("doc_id in (200, 201, 203)"), model).count() == 0


def test_rare_languages_and_texts_behind_a_foreign_header(spark):
    header = TEXTS["en"] + " " + " ".join(TEXTS["en"].split()[::-1] * 4)
    rows = [(i, mixed_words("en", i), "en") for i in range(6000)]
    rows += [(10_000 + i, f"{header} {' '.join(mixed_words('de', 9 * i + j) for j in range(40))}", "de")
             for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs, F.lit(True))
    assert model.languages == ["de", "en"]
    assert [x for x, _ in model.predict([TEXTS["de"], TEXTS["en"]])] == ["de", "en"]


def test_hundreds_of_languages():
    names = [f"l{i}" for i in range(300)]
    texts = [" ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + (i + j) % 26)}" for j in range(12)) for i in range(300)]
    model = LanguageModel.fit(texts * 2, names * 2, rounds=10)
    assert [x for x, _ in model.predict(texts)] == names


def test_whole_texts_are_learned(spark):
    rows = [(i, f"{TEXTS['en']} " * 30 + f"{TEXTS['de']} " * 60 + "Wortende " * 5, "de") for i in range(20)]
    rows += [(100 + i, TEXTS["en"], "en") for i in range(20)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    assert "wortende" in model.lexicon


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    model = fit_language_model(docs, F.lit(True))
    (row,) = identify_languages(docs, model).collect()
    assert row.lang_pred == "und"
    assert label_words(docs, model).count() == 0
    assert LanguageModel.fit([], []).predict(["a"]) == [("und", 0.0)]
