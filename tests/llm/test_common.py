"""Texts of an Arrow batch in slices."""

from __future__ import annotations

import pyarrow as pa

from shopcast.llm.common import text_slices


def test_slices_are_small_and_complete():
    texts = ["a" * 300_000, None, "é" * 100_000, "b" * 3_000_000, ""] * 4  # made up for the test
    found = list(text_slices(pa.RecordBatch.from_pydict({"text": texts}), "text"))
    assert [t.decode() for _, part in found for t in part] == [t or "" for t in texts]
    assert [start for start, _ in found] == [sum(len(part) for _, part in found[:i]) for i in range(len(found))]
    assert all(len(part) == 1 or sum(map(len, part)) <= 1 << 20 for _, part in found)
