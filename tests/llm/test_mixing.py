from collections import defaultdict

import numpy as np
import pytest

from shopcast.llm.mixing import apportion, capped_shares, mix_sources, mixed_texts, word_count

SCHEMA = "doc_id long, text string, source string, target string"


def seat_by_seat(weights, seats, limits):
    given = [0] * len(weights)
    for _ in range(seats):
        free = [i for i in range(len(weights)) if given[i] < limits[i] and weights[i] > 0]
        if not free:
            break
        given[max(free, key=lambda i: (weights[i] / (2 * given[i] + 1), -i))] += 1
    return given


def test_apportionment_matches_seat_by_seat():
    rng = np.random.default_rng(4)
    for _ in range(200):
        n = int(rng.integers(1, 9))
        weights = rng.integers(0, 30, n).astype(float)
        limits = rng.integers(0, 40, n)
        seats = int(rng.integers(0, 120))
        assert apportion(weights, seats, limits).tolist() == seat_by_seat(weights, seats, limits)
    assert apportion([5, 3, 1], 9_000_000_000).tolist() == [5_000_000_000, 3_000_000_000, 1_000_000_000]


def test_excess_is_shared_by_weight():
    assert capped_shares([10, 100, 100], [5, 2, 1], 120, 2).tolist() == pytest.approx([20, 200 / 3, 100 / 3])
    assert capped_shares([0, 0], [1, 1], 0, 2).tolist() == [0, 0]


def test_sources_come_near_their_targets(spark):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(["word"] * int(rng.integers(0, 400))), "hot" if i % 3 == 0 else f"s{i % 5}", "x")
            for i in range(2500)]
    rows += [(3000, None, None, None), (3001, "a b c", None, None), (3002, "\t", "blank", None),
             (None, "no id", "s1", None), (4, rows[4][1], "s4", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("size", word_count("text"))
    mixed = mix_sources(docs, (5, 2, 1))
    got = mixed.collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5), (5, 2, 1)).collect()))
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        assert r.size == len((r.text or "").split())
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    names = sorted(size, key=lambda s: (s is None, s or ""))
    expected = capped_shares([size[s] for s in names], [(5, 2, 1)[i % 3] for i in range(len(names))],
                             1.5 * sum(size.values()), 2)
    for name, share in zip(names, expected):
        assert target[name] == pytest.approx(share)
        assert abs(taken[name] - share) <= max(64, 0.01 * share)
    texts = mixed_texts(mixed)
    words = {r[0]: r[1] for r in texts.groupBy("source").agg({"text": "count"}).collect()}
    assert words
    total = texts.withColumn("n", word_count("text")).groupBy("source").sum("n").collect()
    assert {r[0]: r[1] for r in total} == {s: n for s, n in taken.items() if n}


def test_partial_texts_keep_their_layout(spark):
    rows = [(1, "  def f(x):\n    return x\n\nend\n", 5, 8), (2, None, 0, 0), (3, "a  b", 2, 2), (4, "a\tb", 2, 0)]
    mixed = spark.createDataFrame(rows, "doc_id long, text string, size long, taken long")
    assert sorted(tuple(r)[:2] for r in mixed_texts(mixed).collect()) == [
        (1, "  def f(x):\n    return"), (1, "  def f(x):\n    return x\n\nend\n"), (3, "a  b")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("size", word_count("text"))
    assert mix_sources(docs, (5, 2, 1)).count() == 0
