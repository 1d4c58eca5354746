import os
import random

import pytest
import sentencepiece

from shopcast.llm.pieces import PieceModel, decode_ids, encode_texts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    parts = ["a", "b", "e", "th", "in", "er", "on", "s", " ", "  ", "ion", "=", "-", "é", "漢", "\n", "1", "ab", "."]
    made = ["".join(rng.choice(parts) for _ in range(rng.randrange(80))) for _ in range(500)]
    return made + ["", " ", " " * 50 + "x", "a" * 5000, "brownfoxjumpsoverthelazydog" * 200, "中文字符測試" * 99,
                   "a\x00b", "plain words and more of them. " * 3000]


@needs_model
def test_ids_match_the_library_and_decode_to_the_text(texts):
    model, library = PieceModel.load(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in texts:
        ids = model.encode(text).tolist()
        assert ids == library.encode(text)
        assert model.decode(ids) == text


def unigram_model():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "ba": -3.6, "aba": -5.5, "▁a": -3.3, "bb": -6.0}
    ids = {piece: i for i, piece in enumerate(scores)}
    surface = [p.replace("▁", " ").encode() for p in scores] + [bytes([b]) for b in range(256)]
    return PieceModel(ids, [*scores.values()] + [0.0] * 256, list(range(len(ids), len(ids) + 256)), surface, False)


def test_unigram_search_finds_the_best_segmentation():
    model = unigram_model()
    rng = random.Random(2)
    def best(text):
        """The highest score of any segmentation, by brute force."""
        return max((model.scores[i] + best(text[len(piece):]) for piece, i in model.ids.items()
                    if text.startswith(piece)), default=-1e9) if text else 0.0

    for _ in range(200):
        text = "▁" + "".join(rng.choice("aab") for _ in range(rng.randrange(1, 10)))
        found = list(model.stream(text))
        assert sum(model.scores[i] for i, _, _ in found) == pytest.approx(best(text))
        assert "".join(text[a:b] for _, a, b in found) == text
    long = "abab" * 3000 + "x"
    assert model.decode(model.encode(long)) == long


@needs_model
def test_tables(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, None, None), (1, texts[1], "x"), (9999, "▁", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode_texts(docs, MODEL)
    assert encoded.columns == ["doc_id", "text", "ids", "round_trip"]
    got = decode_ids(encoded, MODEL).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.decoded == (r.text or "").replace("▁", " ")
        assert r.round_trip == (r.text != "▁")
    assert encode_texts(docs.limit(0), MODEL).count() == 0
