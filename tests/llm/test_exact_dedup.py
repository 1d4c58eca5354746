from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopcast.llm.exact_dedup import content_sort_dedup

SCHEMA = "doc_id long, text string, place string, kept string"


def brute_force(rows, keep):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    pick = max if keep == "largest" else min
    return {text: (pick((i for i in ids if i is not None), default=None), len(ids))
            for text, ids in groups.items()}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_matches_brute_force(spark, keep):
    """Made-up rows: one text with a third of all rows, texts with a common opening,
    long texts, nulls and repeated rows."""
    long = "All rights reserved. " * 2000
    rows = [(i, "the same" if i % 3 == 0 else f"{long[:100 * (i % 5)]}{i // 7}", "x", "y")
            for i in range(600)]
    rows += [(600, long + "a", None, None), (601, long + "b", None, None), (602, long + "a", "p", None),
             (603, None, None, None), (604, "", None, None), (5, rows[5][1], "x", "y"),
             (None, "no id", None, None), (None, "no id", None, None), (None, "the same", None, None)]
    got = content_sort_dedup(spark.createDataFrame(rows, SCHEMA), keep=keep)
    assert got.columns == ["doc_id", "text", "place", "keep_id", "group_size", "kept"]
    got = got.collect()
    assert len(got) == len(rows)
    expected = brute_force(rows, keep)
    stay = defaultdict(list)
    for r in got:
        assert (r.keep_id, r.group_size) == expected[r.text or ""]
        if r.kept:
            stay[r.text or ""].append(r.doc_id)
    assert dict(stay) == {text: [best] for text, (best, _) in expected.items()}


def test_empty_table_and_normalised_texts(spark):
    assert content_sort_dedup(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, "A b", None, None), (2, "a B", None, None)], SCHEMA)
    got = content_sort_dedup(rows, normalise=F.lower).where("kept").collect()
    assert [(r.doc_id, r.text) for r in got] == [(1, "A b")]
