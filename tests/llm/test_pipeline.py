import os

import corpus_pipeline
from corpus_pipeline import STAGES, drop_near_copies, recognise_language

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size long, ids string, kept string"
ENGLISH = "the house and the garden of my friend were quiet that morning when we came with all our things "
GERMAN = "das haus und der garten von meinem freund waren still an dem morgen als wir mit allen sachen kamen "


def test_stages_keep_clean_documents_and_columns(spark):
    rows = [(i, f"{(ENGLISH, GERMAN)[i % 2] * 3} {' '.join(f'{x}{i}{j}' for j in range(60) for x in 'ab')}",
             ("en", "de")[i % 2], f"s{i % 4}", 1, None, None, None) for i in range(60)]
    odd = [(100, rows[0][1], "en", "s0"), (101, rows[1][1] + " end", None, None), (102, "12 34", "en", "s1"),
           (103, None, None, None), (104, "", "de", "s1"), (None, ENGLISH * 9, None, "s1"), (7, rows[7][1], "de", "s3")]
    docs = spark.createDataFrame(rows + [(*r, None, None, None, None) for r in odd], COLUMNS)
    ids = []
    for name, stage in STAGES[:4]:
        docs = stage(spark, docs, "").cache()
        assert docs.schema.names == [c.split()[0] for c in COLUMNS.split(", ")]
        ids.append(sorted((r.doc_id is None, r.doc_id or 0) for r in docs.select("doc_id").collect()))
    whole = [(False, i) for i in range(60)]
    assert ids[0] == sorted(whole + [(False, 7), (False, 100), (False, 101), (True, 0)])
    assert ids[1] == sorted([x for x in whole if x[1] != 0] + [(False, 100), (False, 101), (True, 0)])
    assert len(ids[2]) == 61 and (True, 0) in ids[2] and (False, 101) not in ids[2]
    assert set(ids[3]) <= set(ids[2])
    tokens = STAGES[4][1](spark, docs, "").collect()
    assert len(tokens) == len(ids[3]) and all(r.ids and r.round_trip for r in tokens)


def test_documents_without_any_language_label(spark):
    rows = [(1, ENGLISH, None), (2, "été", None), (3, "12 34", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in recognise_language(spark, docs, "").collect()) == [1, 2]


def test_near_copies_with_missing_and_repeated_ids(spark):
    texts = [" ".join(f"{x}{i}" for i in range(400)) for x in "abc"]
    rows = [(1, texts[0]), (5, texts[0] + " end"), (5, texts[1]), (None, texts[2]), (None, texts[2] + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.text[:2], r.doc_id) for r in drop_near_copies(spark, docs, "").collect())
    assert kept == [("a0", 1), ("b0", 5), ("c0", None)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0


def test_run_on_documents(spark):
    got = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert got.count() > 0
