"""SentencePiece encoding and decoding with a streaming Viterbi search."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.common import schema_with, table, text_slices

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
SPLITS = (f"{SPACE}*(?:[{LATIN}]+|[^{LATIN}{SPACE}]+)|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words, and pairs of pieces, that a worker remembers.
REMEMBERED = 1 << 19


def proto_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a serialized protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
        else:
            size = number() if kind == 2 else {1: 8, 5: 4}[kind]
            yield tag >> 3, data[at:at + size]
            at += size


@dataclass
class PieceModel:
    """The vocabulary of a SentencePiece model with byte fallback.

    ``merges`` is true for BPE models, whose scores rank merges, and false for unigram
    models, whose scores are log probabilities.
    """
    ids: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    surface: list[bytes]
    merges: bool
    fits: dict[int, bool] = field(default_factory=dict)
    known: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.ids), default=1)
        self.unknown = min(self.scores, default=0.0) - 10
        self.names = {i: piece for piece, i in self.ids.items()}
        if self.merges:
            self.ends = {i: ends for i in self.names if (ends := self.trace(i))}
            self.ids = {piece: i for piece, i in self.ids.items() if i in self.ends}
        # The length of the longest piece with the same last three characters.
        self.reach: dict[str, int] = {}
        for piece in self.ids:
            self.reach[piece[-3:]] = max(len(piece), self.reach.get(piece[-3:], 2))
        # Where no piece goes on, every path has a boundary: before spaces, and mostly
        # also between Latin letters and other characters.
        self.words = next((split for split in map(re.compile, SPLITS)
                           if all(split.match(p).end() == len(p) for p in self.ids)), None)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a .model file. Its normaliser must leave texts as they are but for spaces."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        kind, normaliser = 1, {}
        for number, value in proto_fields(model.serialized_model_proto()):
            if number == 2:
                kind = dict(proto_fields(value)).get(3, 1)
            elif number == 3:
                normaliser = dict(proto_fields(value))
        if kind not in (1, 2) or normaliser.get(2) or not normaliser.get(3, 1) or normaliser.get(4, 1):
            raise ValueError(f"{path}: only unigram and BPE models that keep all characters are supported")
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
                   for i in range(size)]
        surface = [b"" if model.is_control(i) else bytes([int(model.id_to_piece(i)[3:5], 16)])
                   if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        bytes_ = [i for i in range(size) if model.is_byte(i)]
        if len(bytes_) != 256:
            raise ValueError(f"{path}: the model has no byte fallback")
        return cls({model.id_to_piece(i): i for i in range(size) if not special[i]},
                   [0.0 if special[i] else model.get_score(i) for i in range(size)], bytes_, surface, kind == 2)

    def trace(self, piece: int) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """What stands at the left and the right end of a piece while it is merged.

        Each entry has a part and the rank of the merge that ends it; lower ranks merge
        first. The last entry is the whole piece, which no merge ends. None: merging the
        piece's text gives something else, so no text has this piece.
        """
        parts, left, right = list(self.names[piece]), [], []
        while len(parts) > 1:
            rank, at = min(((-self.scores[i], at) for at in range(len(parts) - 1)
                            if (i := self.ids.get(parts[at] + parts[at + 1])) is not None), default=(0, -1))
            if at < 0:
                return None
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*left, (parts[0], np.inf)], [*right, (parts[0], np.inf)]

    def follows(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces ends in just these pieces.

        A sequence of pieces is what merging a text gives if that holds for each two
        neighbours, so the search needs no more than the last piece of a path. The
        pieces hold if no two parts that meet between them would merge before one of
        the two has become part of something longer; of equal ranks the left goes first.
        """
        before, after, i, j = self.ends[left][1], self.ends[right][0], 0, 0
        while True:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            joined = self.ids.get(a + b)
            if joined is not None and (rank := -self.scores[joined]) < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == np.inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def stream(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(id, start, end) of the best path's pieces; id -1: a character without a piece.

        ``starts``, ``last`` and ``scores`` describe the piece that best ends at each
        boundary from ``base`` on. Pieces still to come start at the last ``longest``
        boundaries. Once the paths back from all of these meet in one boundary, what
        lies before it is certain: it is emitted and forgotten.
        """
        base, check, longest, piece_at, fits = 0, 4 * self.longest, self.longest, self.ids.get, self.fits
        starts, last, scores, reach = [0], [-1], [0.0], self.reach.get

        def settled(until: int) -> list[tuple[int, int, int]]:
            path = []
            while until > base:
                path.append((last[until - base], starts[until - base], until))
                until = starts[until - base]
            return path[::-1]

        for end in range(1, len(text) + 1):
            best, best_start, score = -1, end - 1, scores[-1] + self.unknown
            for start in range(max(base, end - reach(text[max(0, end - 3):end], 2)), end):
                piece = piece_at(text[start:end])
                if piece is None:
                    continue
                if self.merges:  # of all pieces that end here, one goes with the path before it
                    before = last[start - base]
                    if before >= 0:
                        pair = before << 32 | piece
                        fit = fits.get(pair)
                        if fit is None:
                            if len(fits) >= REMEMBERED:
                                fits.clear()
                            fit = fits[pair] = self.follows(before, piece)
                        if not fit:
                            continue
                    best, best_start = piece, start
                    break
                if (own := scores[start - base] + self.scores[piece]) > score or best < 0:
                    best, best_start, score = piece, start, own
            starts.append(best_start)
            last.append(best)
            scores.append(score)
            if end >= check:
                live = set(range(max(base, end - longest + 1), end + 1))
                while len(live) > 1:
                    latest = max(live)
                    live.remove(latest)
                    live.add(starts[latest - base])
                meeting = live.pop()
                yield from settled(meeting)
                starts, last, scores = (x[meeting - base:] for x in (starts, last, scores))
                base, check = meeting, end + 4 * longest
        yield from settled(len(text))

    def word(self, text: str) -> bytes:
        """The ids of a word as 32-bit numbers."""
        ids: list[int] = []
        for piece, start, end in self.stream(text):
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in text[start:end].encode()]
        return np.array(ids, dtype=np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text. Words that came before are looked up."""
        if not text:
            return np.empty(0, dtype=np.int32)
        text, known = SPACE + text.replace(" ", SPACE), self.known
        if self.words is None:
            return np.frombuffer(self.word(text), dtype=np.int32)
        words = self.words.findall(text)
        found = list(map(known.get, words))
        if None in found:
            for at, word in enumerate(words):
                if found[at] is None:
                    ids = known.get(word)
                    if ids is None:
                        ids = self.word(word)
                        if len(word) <= 64:
                            if len(known) >= REMEMBERED:
                                known.clear()
                            known[word] = ids
                    found[at] = ids
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``ids`` (array<int>) and ``round_trip`` to every row of ``docs``.

    ``ids`` are those that the SentencePiece model in ``model_file``, a path on the
    driver, gives the whole text. ``round_trip`` tells whether decoding them gives the
    text back; it fails only for texts that hold the model's own space sign U+2581.
    Null and empty texts have no ids. Columns of ``docs`` named like the added ones
    are replaced.
    """
    docs = docs.drop("ids", "round_trip")
    model = docs.sparkSession.sparkContext.broadcast(PieceModel.load(model_file))  # a vocabulary
    schema = schema_with(docs, ids="array<int>", round_trip="boolean")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.value
        for batch in batches:
            for start, texts in text_slices(batch, text_col):
                ids, same = [], []
                for text in texts:
                    text = text.decode("utf-8", "replace")
                    found = own.encode(text)
                    ids.append(found)
                    same.append(own.decode(found.tolist()) == text)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(same)],
                    names=[*batch.schema.names, "ids", "round_trip"])

    return docs.mapInArrow(encode, schema)


def decode_ids(docs: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of the ids in ``ids_col``, to every row; null ids give null."""
    docs = docs.drop("decoded")
    model = docs.sparkSession.sparkContext.broadcast(PieceModel.load(model_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids.as_py() is None else model.value.decode(ids.as_py())
                     for ids in batch.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "decoded"])

    return docs.mapInArrow(decode, schema_with(docs, decoded="string"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every whole document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, default_model()).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), "round_trip")
