import numpy as np
import pytest
import xxhash

from shopcast.llm.components import connected_components
from shopcast.llm.simhash import (VantageTree, leaf_links, near_duplicates, near_links, pair_masks, pair_reach,
                                   simhash)


def plain_simhash(text, words):
    parts = text.encode().lower().split()
    shingles = [b" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """Smallest node reachable, by brute force."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprints_match_plain_python():
    texts = ["", " \t ", "One", "a b c d", "a b c d e", "Ä B c d\x0be f g h " * 50, "x y " * 40000]
    assert [int(x) for x in simhash([t.encode() for t in texts], 4)] == [plain_simhash(t, 4) for t in texts]


def test_spark_hash_agrees(spark):
    value = spark.sql("select xxhash64('a b c d')").first()[0]
    assert value % 2 ** 64 == int(simhash([b"A b  c\nd"], 4)[0])


def test_tree_reaches_every_close_point():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 2 ** 64, 3000, dtype=np.uint64)
    near = points ^ (np.uint64(1) << rng.integers(0, 21, 3000, dtype=np.uint64))
    tree = VantageTree.grow(points[:500], (1 << 21) - 1, 1, 5, rng)
    home = dict(zip(*(x.tolist() for x in tree.leaves(near, 0))))
    reached = set(zip(*(x.tolist() for x in tree.leaves(points, 1))))
    assert all((row, leaf) in reached for row, leaf in home.items())
    assert len(reached) < 0.5 * 3000 * 2 ** 5


def test_close_fingerprints_agree_on_a_pair_of_blocks():
    rng = np.random.default_rng(4)
    assert [pair_reach(bits, 6) for bits in (0, 4, 5, 6, 12)] == [0, 0, 1, 2, 4]
    for bits in range(13):
        for _ in range(200):
            change = sum(1 << int(bit) for bit in rng.choice(64, bits, replace=False))
            assert min((change & mask).bit_count() for mask in pair_masks(6)) <= pair_reach(bits, 6)


def test_a_large_leaf_is_split():
    """Each of 40,000 fingerprints finds its neighbour, which differs outside the tree's bits."""
    rng = np.random.default_rng(5)
    points = np.unique(rng.integers(0, 2 ** 64, 20_000, dtype=np.uint64))
    both = np.concatenate((points, points ^ np.uint64(1 << 60)))
    a, b = leaf_links(both, both, 4, np.uint64((1 << 21) - 1), 0)
    assert set((a ^ b).tolist()) == {1 << 60} and len(np.unique(np.concatenate((a, b)))) == len(both)


@pytest.mark.parametrize("bits,hot", [(4, 50_000), (4, 15), (6, 15)])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, bits, hot):
    monkeypatch.setattr("shopcast.llm.simhash.LEAF_SIZE", 20)
    monkeypatch.setattr("shopcast.llm.simhash.HOT_ROWS", hot)
    rng = np.random.default_rng(2)
    values = set(map(int, rng.integers(0, 2 ** 64, 300, dtype=np.uint64)))
    for v in list(values)[:60]:  # chains of close fingerprints
        for _ in range(4):
            for bit in rng.choice(64, rng.integers(1, 6), replace=False):
                v ^= 1 << int(bit)
            values.add(v)
    values |= {12345 ^ 1 << i for i in range(64)}  # a group of near copies
    signed = [v - 2 ** 64 if v >= 2 ** 63 else v for v in values]
    expected = components(signed, lambda a, b: a != b and ((a ^ b) % 2 ** 64).bit_count() <= bits)
    found = near_links(spark.createDataFrame([(v,) for v in signed], "print long"), bits)
    got = dict(map(tuple, connected_components(found).collect()))
    assert {v: got.get(v, v) for v in signed} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


@pytest.mark.parametrize("rows", [[], [(None, None, "x")]])
def test_tables_without_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = [tuple(r) for r in near_duplicates(docs, 4, 4).collect()]
    assert got == [(None, "0" * 16, None) for _ in rows]


def test_documents_match_brute_force(spark):
    words = [f"w{i}" for i in range(400)]
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(words, 120)) for _ in range(30)]
    texts += [t + " end" for t in texts[:10]] + texts[:5] + [None, "", "  ", "one", "One"]
    rows = [(i, t) for i, t in enumerate(texts)]
    prints = {i: plain_simhash(t or "", 4) for i, t in rows}
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 4).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in prints}
