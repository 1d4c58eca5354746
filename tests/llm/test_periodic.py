import random

import pytest

from shopcast.llm import periodic
from shopcast.llm.periodic import collapse_runs, run_report, text_runs


def brute_force(words):
    """Every maximal stretch with its smallest period, and the words outside of repetitions."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    runs = sorted((start, length, period) for (start, length), period in found.items())
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), b" ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_text(rng):
    """Words of a small vocabulary with repeated passages in between, also of repeated passages."""
    vocabulary = [b"w%d" % i for i in range(rng.choice([1, 2, 5, 1000]))]
    words = []
    for _ in range(rng.randrange(6)):
        passage = [rng.choice(vocabulary) for _ in range(rng.randrange(1, rng.choice([4, 20, 90])))]
        if rng.random() < 0.3:
            passage = passage * 5 + [b"x"]
        copies = passage * rng.choice([1, 1, 3, 4, 7])
        words += copies[:len(copies) - rng.randrange(len(passage))]
    return b" ".join(words)


@pytest.mark.parametrize("direct", [16, 2])
def test_runs_match_brute_force(monkeypatch, direct):
    monkeypatch.setattr(periodic, "DIRECT", direct)
    rng = random.Random(direct)
    for _ in range(40):
        texts = [made_up_text(rng) for _ in range(10)]
        for text, (runs, collapsed) in zip(texts, text_runs(texts), strict=True):
            want, kept = brute_force(text.split())
            assert [tuple(r) for r in runs.tolist()] == want
            assert collapsed == kept


def test_long_periods_in_long_texts():
    rng = random.Random(1)
    words = [b"w%d" % rng.randrange(50_000) for _ in range(40_000)]
    text = words + words[-9_000:] * 4 + [b"end"]
    (runs, collapsed), = text_runs([b" ".join(text)])
    assert runs.tolist() == [[31_000, 45_000, 9_000]]
    assert collapsed.split() == words + [b"end"]


def test_odd_rows(spark):
    rows = [(1, None, 7), (2, "", 7), (None, " \n ", 7), (4, "Ab ab " * 3 + "Ab", 7), (4, "a\ta a a\na a", 7),
            (4, "a\ta a a\na a", 7), (5, "é " * 8 + "\xa0", 7), (6, "b" * 3_000_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    assert got == [(1, [], ""), (2, [], ""), (None, [], ""), (4, [], "Ab ab Ab ab Ab ab Ab"), (4, [(0, 6, 1)], "a"),
                   (4, [(0, 6, 1)], "a"), (5, [(0, 8, 1)], "é \xa0"), (6, [], "b" * 3_000_000)]
    assert collapse_runs(docs.limit(0)).count() == 0
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert (report[5].n_runs, report[5].start, report[5].length, report[5].period, report[5].exponent_milli) == (1, 0, 8, 1, 8000)
    assert report[1].n_runs == 0 and report[1].start is None and len(report[1].runs_sha256) == 64
