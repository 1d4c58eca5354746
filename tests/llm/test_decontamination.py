import random
import re

from pyspark.sql import functions as F

from shopcast.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, own in items:
        own = words_of(own)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else ()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), hit, found - {None}


def test_passages_match_brute_force(spark):
    rng = random.Random(2)

    def prose(n, of=30):
        return [rng.choice(["W%d", "w%d", "é%d"]) % rng.randrange(of) for _ in range(n)]

    items = [(i, " ".join(prose(rng.choice([1, 2, 5, 9, 10, 11, 40]), 400))) for i in range(60)]
    items += [(60, items[6][1]), (61, None), (62, " .,"), (None, items[7][1]), (63, "Q?"), (64, " ".join(prose(15, 2)))]
    docs = []
    for i in range(200):
        words = prose(rng.randrange(60), rng.choice([2, 400]))
        for _ in range(rng.randrange(4)):
            own = (rng.choice(items)[1] or "").upper().split()
            start = rng.randrange(len(own) + 1)
            at = rng.randrange(len(words) + 1)
            words[at:at] = own[start:start + rng.randrange(5, 30)]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(words), "x"))
    docs += [(1000, None, "x"), (1001, "", "x"), (None, items[8][1], "x"), (3, docs[3][1], "x"), (1002, "q " * 300_000, "x")]
    # The clashing names "items" and "n_words" must not matter.
    rows = spark.createDataFrame(docs, "doc_id long, text string, items string").withColumn("n_words", F.lit(None).cast("int"))
    got = find_contamination(rows, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(docs)
    want = {i: brute_force(text, items) for i, text, _ in docs}
    assert sum(1 for _, hit, _ in want.values() if hit) > 50
    for r in got:
        n, hit, found = want[r.doc_id]
        assert r.n_words == n
        assert [(s.start, s.end) for s in r.spans] == spans_of(hit)
        assert sorted(r["items"]) == sorted(found)


def spans_of(hit):
    """Stretches of consecutive numbers."""
    starts = sorted(i for i in hit if i - 1 not in hit)
    ends = sorted(i + 1 for i in hit if i + 1 not in hit)
    return list(zip(starts, ends))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert find_contamination(docs.limit(0), items).count() == 0
    (row,) = find_contamination(docs, items.limit(0)).collect()
    assert (row.n_words, row.spans, row["items"]) == (2, [], [])
    (row,) = find_contamination(docs, items).collect()
    assert ([tuple(s) for s in row.spans], row["items"]) == ([(0, 1)], ["x"])
