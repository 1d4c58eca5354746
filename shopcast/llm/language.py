"""Language identification with a linear-chain conditional random field."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.common import schema_with, table, text_slices

#: Labelled documents that the model is fitted on, at most, and words of a piece of their texts.
TRAINING_DOCUMENTS, PIECE = 1_000, 50
#: Feature weights for each language; features share them by their hash.
BUCKETS = 1 << 17
WORDS = regex.compile(r"\p{L}+")
UNDETERMINED = "und"
#: Distinct words whose feature sums a worker remembers.
REMEMBERED = 1 << 19


def word_features(word: str, lexicon: dict[str, int]) -> list[int]:
    """Buckets of a word's prefixes, suffixes, character n-grams and lexicon entry."""
    marked = f"<{word}>"
    names = [marked[i:i + 3] for i in range(len(marked) - 2)]
    names += [marked[:2], marked[:4], marked[-2:], marked[-4:], marked[-5:], f"lexicon {lexicon.get(word)}"]
    if word in lexicon:
        names.append(marked)
    return [BUCKET_OF[name] for name in names]


class Buckets(dict):
    """Buckets of feature names, computed once; affixes and n-grams soon repeat."""

    def __missing__(self, name: str) -> int:
        bucket = crc32(name.encode()) % BUCKETS
        if len(self) < REMEMBERED:
            self[name] = bucket
        return bucket


BUCKET_OF = Buckets()


def forward_backward(scores: np.ndarray, moves: np.ndarray, start: np.ndarray, lengths: np.ndarray,
                     pairs: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Label probabilities of every word of many texts at once.

    ``scores`` (words x labels) holds the texts' words one after another, ``moves`` the
    transition scores and ``start`` the scores of the first label. Returns the
    probabilities, each text's log partition sum, and, with ``pairs``, the expected
    number of each transition. Texts are worked on in order of length, so that the k-th
    words of all texts that have one form one step.
    """
    order = np.argsort(-lengths, kind="stable")
    firsts = (np.cumsum(lengths) - lengths)[order]
    counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    top = scores.max(axis=1, keepdims=True)
    emit, move = np.exp(scores - top), np.exp(moves)
    forward, scale = np.empty_like(emit), np.ones(len(emit))
    before = None
    for step, n in enumerate(counts):
        at = firsts[:n] + step
        value = (np.exp(start) if before is None else before[:n] @ move) * emit[at]
        total = value.sum(axis=1)
        before = value / total[:, None]
        forward[at], scale[at] = before, total
    backward = np.ones_like(emit)
    expected = np.zeros_like(move) if pairs else None
    for step in range(len(counts) - 1, 0, -1):
        n = counts[step]
        at = firsts[:n] + step
        after = emit[at] * backward[at] / scale[at][:, None]
        backward[at - 1] = after @ move.T
        if pairs:
            expected += move * (forward[at - 1].T @ after)
    logs = np.log(scale) + top[:, 0]
    ends = np.concatenate(([0], np.cumsum(logs)))
    stops = np.cumsum(lengths)
    return forward * backward, ends[stops] - ends[stops - lengths], expected


@dataclass
class LanguageModel:
    """Weights of the field: ``weights`` by feature and language, ``moves`` between them."""
    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray
    start: np.ndarray
    known: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.sums = np.zeros((0, len(self.languages)))  # of a known word's weights

    @classmethod
    def fit(cls, texts: Sequence[str], labels: Sequence[str], rounds: int = 40, seed: int = 3) -> LanguageModel:
        """Fit by maximum likelihood on texts whose words are in one language each.

        Pieces of the texts are strung together in threes, so that the field also learns how
        often a text changes its language. Words seen five times or more, nine in ten of them
        in one language, form the lexicon.
        """
        languages = sorted(set(labels))
        number = {name: i for i, name in enumerate(languages)}
        parts = []
        for text, label in zip(texts, labels):
            words = WORDS.findall(text.lower())
            parts += [(words[i:i + PIECE], number[label]) for i in range(0, len(words), PIECE)]
        order = np.random.default_rng(seed).permutation(len(parts))
        words = [w for i in order for w in parts[i][0]]
        gold = np.repeat([parts[i][1] for i in order], [len(parts[i][0]) for i in order]).astype(int)
        sizes = np.array([len(parts[i][0]) for i in order], dtype=int)
        lengths = np.add.reduceat(sizes, np.arange(0, len(sizes), 3)) if len(sizes) else sizes
        seen = Counter(zip(words, gold.tolist()))
        total = Counter(words)
        lexicon = {w: g for (w, g), n in seen.items() if total[w] >= 5 and n >= 0.9 * total[w]}
        k = len(languages)
        model = cls(languages, lexicon, np.zeros((BUCKETS, k), dtype=np.float32), np.zeros((k, k)), np.zeros(k))
        if not words:
            return model
        distinct, word_at = np.unique(np.array(words, dtype=object), return_inverse=True)
        features = [word_features(w, lexicon) for w in distinct]
        ends = np.cumsum([0, *map(len, features)])
        flat = np.concatenate(features)
        owner = np.repeat(np.arange(len(distinct)), np.diff(ends))
        used, flat = np.unique(flat, return_inverse=True)
        truth = np.zeros((len(words), k))
        truth[np.arange(len(words)), gold] = 1
        firsts = np.cumsum(lengths) - lengths
        inner = np.ones(len(words), dtype=bool)
        inner[firsts] = False
        true_moves = np.zeros((k, k))
        np.add.at(true_moves, (gold[:-1][inner[1:]], gold[1:][inner[1:]]), 1)
        values = [np.zeros((len(used), k)), model.moves, model.start]
        means, squares = ([np.zeros_like(v) for v in values] for _ in range(2))
        for step in range(1, rounds + 1):
            sums = np.add.reduceat(values[0][flat], ends[:-1], axis=0)
            shares, _, expected = forward_backward(sums[word_at], values[1], values[2], lengths, pairs=True)
            miss = truth - shares
            by_word = np.stack([np.bincount(word_at, miss[:, j], len(distinct)) for j in range(k)], axis=1)
            slopes = [np.stack([np.bincount(flat, by_word[owner, j], len(used)) for j in range(k)], axis=1)
                      - 0.5 * values[0], true_moves - expected - 0.1 * values[1], miss[firsts].sum(axis=0) - values[2]]
            for value, slope, mean, square in zip(values, slopes, means, squares):  # Adam
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                value += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        model.weights[used] = values[0]
        return model

    def label(self, texts: Sequence[str]) -> Iterator[tuple[list[str], np.ndarray]]:
        """(words, probabilities of the languages for each word) of every text."""
        words = [WORDS.findall(t.lower()) for t in texts]
        every = [w for own in words for w in own]
        rows = list(map(self.known.get, every))
        new = {w for w, row in zip(every, rows) if row is None} if None in rows else ()
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(every)
        if new:
            features = [word_features(w, self.lexicon) for w in new]
            starts = np.cumsum([0, *map(len, features)])[:-1]
            sums = np.add.reduceat(self.weights[list(chain.from_iterable(features))], starts, axis=0)
            self.sums = np.concatenate((self.sums[:len(self.known)], sums))
            self.known.update(zip(new, range(len(self.known), len(self.sums))))
            rows = list(map(self.known.get, every))
        lengths = np.array([len(own) for own in words], dtype=int)
        if every and self.languages:
            shares, _, _ = forward_backward(self.sums[np.array(rows)], self.moves, self.start, lengths)
        else:
            shares = np.zeros((len(every), len(self.languages)))
        end = 0
        for own in words:
            yield own, shares[end:end + len(own)]
            end += len(own)

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """The language of most words of each text, weighted by their letters, and its share."""
        found = []
        for words, shares in self.label(texts):
            if not words or not self.languages:
                found.append((UNDETERMINED, 0.0))
                continue
            letters = np.fromiter(map(len, words), dtype=float)
            share = letters @ shares / letters.sum()
            found.append((self.languages[int(share.argmax())], float(min(1.0, share.max()))))
        return found


def fit_language_model(docs: DataFrame, allowed: Column, text_col: str = "text", label_col: str = "lang",
                       order_col: str = "doc_id") -> LanguageModel:
    """Fit on a seeded sample of the labelled rows that ``allowed`` admits.

    About TRAINING_DOCUMENTS rows come to the driver with their whole texts. Every label has
    an equal share of them but at least one row, or all its rows if they are fewer.
    """
    rows = docs.where(allowed & F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"),
        F.xxhash64(order_col, text_col, F.lit(5)).alias("place"))
    sizes = sorted((r.size, r.label) for r in rows.groupBy("label").agg(
        F.count_distinct("place").alias("size")).collect())
    shares, left = {}, TRAINING_DOCUMENTS
    for i, (size, label) in enumerate(sizes):
        shares[label] = min(size, max(1, left // (len(sizes) - i)))
        left -= shares[label]
    # Places are spread evenly, so a little more than the share of a label lies below its bound.
    bounds = docs.sparkSession.createDataFrame(
        [(label, (shares[label] + 5 * shares[label] ** 0.5 + 20) / size) for size, label in sizes],
        "label string, bound double")

    sample = (rows.join(F.broadcast(bounds), "label")
              .where(F.shiftrightunsigned("place", 11) / 2.0 ** 53 < F.col("bound")).select("label", "text", "place")
              .groupBy("place", "label").agg(F.min("text").alias("text")).toPandas().sort_values(["place", "label"]))
    sample = sample[sample.groupby("label").cumcount() < sample["label"].map(shares)]
    return LanguageModel.fit(sample["text"].tolist(), sample["label"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to every row of ``docs``.

    ``lang_pred`` is the language that holds most of the text's letters and ``lang_score``
    its share; ``und`` and 0 for null texts and texts without letters. Columns of ``docs``
    named like the added ones are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS weights a language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch, text_col):
                found = shared.value.predict([t.decode("utf-8", "replace") for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, len(texts)).columns, pa.array([x for x, _ in found], pa.string()),
                     pa.array([x for _, x in found], pa.float64())],
                    names=[*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(predict, schema_with(docs, lang_pred="string", lang_score="double"))


def label_words(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, position, word, lang, probability) of each word, also of texts that mix languages.

    Null texts and texts without letters give no rows; repeated documents give repeated
    rows. Other columns of ``docs`` are ignored. A model without languages labels no word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, text in zip(frame["id"], frame["text"]):
                own, shares = next(shared.value.label([text or ""]))
                if own and shared.value.languages:
                    best = shares.argmax(axis=1)
                    yield pd.DataFrame({"doc_id": pd.array([doc_id] * len(own), dtype="Int64"),
                                        "position": range(len(own)), "word": own,
                                        "lang": [shared.value.languages[i] for i in best],
                                        "probability": shares.max(axis=1)})

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        words, "doc_id long, position int, word string, lang string, probability double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every whole document, learned from three quarters of the labels."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_language_model(docs, ~held_out)
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
