from collections import Counter, defaultdict

from shopcast.llm.sharding import balanced_shards, longest_first


def test_largest_goes_to_the_least_loaded():
    assert longest_first([(0, 3), (1, 7), (2, 6), (3, 5), (4, 4)], 2) == [(1, 0), (2, 1), (3, 1), (4, 0), (0, 0)]
    assert longest_first([], 3) == []


def test_shards_are_balanced_and_groups_stay_together(spark):
    rows = [(i, 100 + i * 7919 % 900, i // 3 if i % 4 else -1, "x") for i in range(6000)]
    rows += [(None, None, None, None), (5, 10, 1, "x"), (5, 10, 1, "x")]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, size long, grp long, shard string"),
                          3, "size", "grp").collect()
    assert len(got) == len(rows)
    shards, sizes, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in got:
        shards[r.grp].add(r.shard)
        sizes[r.shard] += r["size"] or 0
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 3000


def test_empty_table(spark):
    assert balanced_shards(spark.createDataFrame([], "doc_id long, size long, grp long"), 8, "size", "grp").count() == 0
