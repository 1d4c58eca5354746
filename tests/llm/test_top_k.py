import re

import numpy as np
import pytest

from shopcast.llm import top_k as module
from shopcast.llm.top_k import top_k, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, k):
    vectors = [(i, np.floor(64 * np.array(v, dtype=np.float32).astype(float))) for i, v, *_ in rows
               if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for query, a in {i: v for i, v in vectors if i % 20 == 0}.items():
        best = sorted((-int(a @ b), i) for i, b in vectors if i != query)[:k]
        found |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("block, rows", [(4096, 30), (64, 700)])
def test_matches_brute_force(spark, monkeypatch, block, rows):
    """Includes one vector that a third of the rows share, vectors with odd components and large ones."""
    monkeypatch.setattr(module, "BLOCK", block)
    rng = np.random.default_rng(6)
    same = rng.normal(size=8)
    data = [(i, (same if i % 3 == 0 else rng.normal(size=8) * (50 if i % 50 == 0 else 1)).tolist(), "x")
            for i in range(rows)]
    data += [(10_000, None, "x"), (10_020, [None] * 8, "x"), (10_040, [float("nan")] * 8, "x"), (None, [1.0] * 8, "x"),
             (10_060, [float("inf")] * 8, None), (10_080, [0.0] * 8, None), (10_001, data[1][1], None)]
    vectors = whole_vectors(spark.createDataFrame(data, SCHEMA), 64, "vec_id", "embedding")
    for k in (5, 20, 50):
        got = [tuple(r) for r in top_k(vectors.where("id % 20 = 0"), vectors, k).collect()]
        assert len(got) == len(set(got))
        assert set(got) == brute_force(data, k)


def test_empty_tables(spark):
    vectors = whole_vectors(spark.createDataFrame([(1, [1.0], None)], SCHEMA), 64, "vec_id", "embedding")
    assert top_k(vectors.limit(0), vectors, 5).count() == 0
    assert top_k(vectors, vectors.limit(0), 5).count() == 0
    assert top_k(vectors, vectors, 5).count() == 0


def test_copies_of_queries_are_never_broadcast(spark):
    """Each group of candidates gets a copy of the queries: together far more than the table they come from."""
    rows = [(i, [float(i % 7), 1.0], None) for i in range(100)]
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA), 64, "vec_id", "embedding")
    plan = top_k(vectors.where("id % 20 = 0"), vectors, 5)._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode" in plan
    assert not re.search(r"BroadcastHashJoin \[(group|block)#", plan)
