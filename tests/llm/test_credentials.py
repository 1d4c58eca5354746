"""All credentials in these tests are made up."""

import random
import re
import time

from shopcast.llm.credentials import SCOPE, find_credentials

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KEY = "wJalrXUtnFEMIzK7MDENGybPxRfiCYzzEXAMPLEK"


def plain(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_strong_findings_match_brute_force(spark):
    rng = random.Random(3)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", ":", "=", " ", " ", '"', "'", "abc", "abcdefg", "é😀",
             "AKIA", "AKIA" + "Q7" * 8, "AKIASHORT", "0123456789abcdef" * 2, "f" * 23, "\n", "-x_.", "漢"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(400)]
    texts += [None, "", "token: token: abcdefgh", "nothing " * 5000 + "passwd=hunter22 ", "token=abcdef " * 2000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    got = find_credentials(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        text = r.text or ""
        assert [tuple(s)[:4] for s in r.secrets if s.rank < 3] == plain(text)
        assert all(s.value == text[s.start:s.end] for s in r.secrets)


def test_weak_parts_need_their_complement(spark):
    access, far = "AKIA" + "Z9" * 8, " ." * SCOPE
    host = "https://store.example.com"
    cases = {f"{KEY}": [], f"{host} {KEY}": [], f"{access} {KEY}": ["access", "key"],
             f"{access}{far}{KEY}": ["access"], f"{access} {host}": ["access"],
             f"{host} {access} {KEY}": ["endpoint", "access", "key"],
             f"{KEY}{KEY} {access}": ["access"]}
    rows = spark.createDataFrame([(t,) for t in cases], "text string")
    assert {r.text: [s.kind for s in r.secrets] for r in find_credentials(rows).collect()} == cases
    assert find_credentials(rows.limit(0)).count() == 0


def test_time_grows_with_the_matches_of_a_text(spark):
    """Made-up credentials: four times as many take about four times as long, not sixteen."""
    def seconds(n):
        text = " ".join(f"AKIA{'A' * 16} {i:040d} https://h{i}.example" for i in range(n))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        began = time.perf_counter()
        assert len(find_credentials(docs).first().secrets) >= 2 * n
        return time.perf_counter() - began

    seconds(10)
    assert seconds(12_000) < 8 * max(seconds(3_000), 0.5)
