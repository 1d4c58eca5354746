import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopcast.llm import hard_negatives as module
from shopcast.llm.hard_negatives import cells_by_bound, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, scale=256):
    """Anchors: ids divisible by 10. Rows that take no part are left out already."""
    whole = [(i, [int(x * scale // 1) for x in v], label) for i, v, label, _ in rows]
    out = []
    for anchor, a, label in whole:
        if anchor % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in whole if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and -80 * score <= -100 * s[0] <= -100 * score][:5]
            out += [(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(fits)]
    return out


@pytest.mark.parametrize("cell", [1024, 8])
def test_negatives_match_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(module, "CELL", cell)
    monkeypatch.setattr(module, "BLOCK", 4 * cell)
    rng = random.Random(cell)
    centres = [[rng.gauss(0, 1) for _ in range(7)] for _ in range(6)]
    rows = []
    for i in range(700):
        at = rng.randrange(6)
        vector = [rng.gauss(c, 0.3) for c in centres[at]] if i % 3 else centres[0]  # a third are copies
        rows.append((i, [round(x * 64) / 64 for x in vector], at if rng.random() < 0.8 else rng.randrange(7), None))
    rows[5] = (5, rows[5][1][:4], 6, None)  # a shorter vector
    odd = [(1000, None, 1, None), (1010, [1.0, None], 1, None), (1020, [float("nan")], 1, None), (1030, [1.0], None, None),
           (None, [1.0], 1, None), (1040, [float("-inf")], 1, None)]
    got = hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute_force(rows)
    assert len(want) > 500
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_few_rows(spark):
    rows = spark.createDataFrame([(0, [1.0, 1.0], 1, None), (1, [1.0, 1.0], 1, None), (2, [1.0, 0.9], 2, None),
                                  (2, [1.0, 0.9], 2, None), (3, [], 2, None)], SCHEMA)
    found = hard_negatives(rows, F.col("vec_id") == 0).collect()
    assert [tuple(r)[:4] for r in sorted(found)] == [(0, 1, 1, 2), (0, 1, 2, 2)]
    assert hard_negatives(rows.where("label = 1"), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(rows.limit(0), F.col("vec_id") == 0).count() == 0


def test_visits_of_cells_are_never_broadcast(spark):
    """Each anchor goes to many cells: together far more than the table of anchors."""
    rows = spark.createDataFrame([(i, [float(i % 5), 1.0], i % 2, None) for i in range(60)], SCHEMA)
    plan = hard_negatives(rows, F.col("vec_id") % 10 == 0)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Join \[cell#", plan)
    assert not re.search(r"BroadcastHashJoin \[cell#", plan)


def test_cells_come_by_bound():
    left, right = np.random.default_rng(1).normal(size=(2, 9))
    found = list(cells_by_bound(left, right[:7]))
    assert sorted(cell for _, cell in found) == list(range(63))
    assert [bound for bound, _ in found] == sorted((bound for bound, _ in found), reverse=True)
    assert all(abs(bound - left[cell // 7] - right[cell % 7]) < 1e-12 for bound, cell in found)
