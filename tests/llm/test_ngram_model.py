import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopcast.llm import ngram_model as module
from shopcast.llm.ngram_model import build_filter, score_texts

SCHEMA = "doc_id long, text string, score string"


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


@pytest.mark.parametrize("frequent", [1 << 18, 50])
def test_base_scores_match_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(module, "FREQUENT", frequent)
    rng = random.Random(8)
    words = [f"W{i}" for i in range(2000)]
    rows = [(i, " ".join(words[min(1999, int(rng.paretovariate(0.6)))] for _ in range(rng.randrange(120))), "x")
            for i in range(300)]
    rows += [(1000, None, None), (1001, "", None), (None, "no id", None), (3, rows[3][1], "x"), (1002, "a " * 50_000, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    counts = Counter(t for i, text, _ in rows if i is None or i % 5 for t in tokens(text))
    total = sum(counts.values())
    got = score_texts(docs, F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))).collect()
    assert len(got) == len(rows)
    texts = {i: text for i, text, _ in rows}
    for r in got:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score <= 0


def test_one_text_of_many_different_words(spark):
    text = " ".join(f"w{i}" for i in range(300_000))
    (row,) = score_texts(spark.createDataFrame([(1, text, None)], SCHEMA), F.lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (300_001,) * 3
    assert row.base_score == pytest.approx(300_001 * math.log10(2 / 600_003))


@pytest.mark.parametrize("frequent", [1 << 18, 50])
def test_scores_match_exact_counts(spark, monkeypatch, frequent):
    """The model stated with exact counts, rounded as the filter rounds them."""
    monkeypatch.setattr(module, "FREQUENT", frequent)
    rng = random.Random(4)
    texts = {i: [f"w{min(900, int(rng.paretovariate(0.7)))}" for _ in range(rng.randrange(80))] for i in range(400)}
    words, pairs = Counter(), Counter()
    for i, own in texts.items():
        if i % 7:
            words.update([*own, "END"])
            pairs.update(zip(["END", *own], [*own, "END"]))
    size, levels = sum(words.values()) + len(words) + 1, Counter(n.bit_length() - 1 for n in words.values())
    kept = [level for level in levels if sum(n for other, n in levels.items() if other >= level) <= frequent]
    often = min(kept, default=max(levels) + 1)

    def rounded(n):
        return n if n < 2 else 1.4 * 2 ** (n.bit_length() - 1)

    def chance(before, word):
        n, m = (words[w] if words[w] >= 2 ** often or w == "END" and w is before else rounded(words[w])
                for w in (word, before))
        alone = (n + 1) / size
        return alone if not m else 0.15 * min(rounded(pairs[before, word]), m) / m + 0.85 * alone

    rows = [(i, " ".join(own), None) for i, own in texts.items()]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 7 != 0).collect()}
    want = {i: sum(math.log10(chance(*pair)) for pair in zip(["END", *own], [*own, "END"])) for i, own in texts.items()}
    close = [got[i].score == pytest.approx(want[i], rel=1e-4) for i in texts]
    assert sum(close) > 0.9 * len(close)  # the others met a false positive of the filter
    assert all(abs(got[i].score - want[i]) < 0.05 * len(texts[i]) + 1 for i in texts)


def test_known_passages_score_higher(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    rows = [(i, " ".join(rng.choice(words) for _ in range(60)) + " " + passage, None) for i in range(50)]
    rows += [(100, passage, None), (101, " ".join(rng.sample(passage.split(), 60)), None)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < 100).collect()}
    assert got[100].score > got[101].score + 60
    assert got[100].base_score == pytest.approx(got[101].base_score)


def test_passages_of_a_single_text_are_known(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [(1, " ".join(words), None), (100, " ".join(words), None), (101, " ".join(words[::-1]), None)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < 100).collect()}
    assert got[100].score > got[101].score + 300
    assert got[100].base_score == pytest.approx(got[101].base_score)


@pytest.mark.parametrize("segments, parts", [(1 << 10, 1), (1, 2)])
def test_filter_keeps_every_count_to_a_factor_of_two(spark, monkeypatch, segments, parts):
    monkeypatch.setattr(module, "SEGMENTS", segments)
    rng = np.random.default_rng(1)
    keys = rng.integers(-2 ** 63, 2 ** 63, 20_000)
    levels = np.minimum(rng.geometric(0.5, 20_000) - 1, 9)
    frame = pd.DataFrame({"key": keys, "level": levels})
    sizes = frame.groupby("level").size().rename("size").reset_index()
    built = build_filter(spark.createDataFrame(frame), sizes)
    assert len(built.parts) >= parts
    found = np.floor(np.log2(built.counts(keys.view(np.uint64))))
    assert (found >= levels).all() and (found > levels).mean() < 0.01
    assert (built.counts(rng.integers(0, 2 ** 63, 20_000).astype(np.uint64)) > 0).mean() < 0.01


def test_tables_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b", None)], SCHEMA)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    (row,) = score_texts(docs, F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)
