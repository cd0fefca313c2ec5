"""Language identification by unigram pieces, summed over all segmentations.

A language is a distribution over the pieces of a fixed vocabulary. A word can be cut into
pieces in many ways; its probability is the sum over all of them, which the forward
algorithm finds from left to right. Words of a batch go through it together, one character
position at a time, and each distinct word only once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

UNDETERMINED = "und"
LONGEST_WORD = 24  # letters; longer runs of letters are scored in sections of this length
LONGEST_PIECE = 10
_words = re.compile(r"[^\W\d_]{1,%d}" % LONGEST_WORD).findall
_FACTOR = 0x9E3779B97F4A7C15  # any large odd number


def vocabulary_pieces(model_path: str) -> list[str]:
    """Lower-case letter pieces of a SentencePiece model, a leading space written as ``^``."""
    sp = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    pieces = {sp.id_to_piece(i).replace("▁", "^").lower() for i in range(sp.get_piece_size())}
    return sorted(p for p in pieces if re.fullmatch(r"\^?[^\W\d_]+", p) and len(p) <= LONGEST_PIECE)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Lattice:
    """All ways to cut words into pieces, for many words at once."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces) + 1  # the last place is any single character outside the vocabulary
        hashes = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            h = 0
            for c in piece:
                h = (h * _FACTOR + ord(c) + 1) % 2**64
            hashes[i] = h
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def groups(self, words: list[str]) -> Iterator[tuple[np.ndarray, dict[tuple[int, int], np.ndarray]]]:
        """Words by length: their places in the list, and the piece number at every (start, end)."""
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_length.setdefault(len(word), []).append(i)
        with np.errstate(over="ignore"):
            for length, every in by_length.items():
                for at in range(0, len(every), 20_000):
                    places = every[at : at + 20_000]
                    chars = _codes("".join("^" + words[i] for i in places)).reshape(len(places), length + 1).astype(np.uint64)
                    yield np.array(places), self._pieces(chars.T + np.uint64(1))

    def _pieces(self, chars: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        found, n = {}, len(chars)
        for start in range(n):
            h = np.zeros(chars.shape[1], np.uint64)
            for end in range(start + 1, min(n, start + LONGEST_PIECE) + 1):
                h = h * np.uint64(_FACTOR) + chars[end - 1]
                at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
                known = self.hashes[at] == h
                piece = np.where(known, self.order[at], self.size - 1 if end == start + 1 else -1)
                if (piece >= 0).any():
                    found[start, end] = piece
        return found

    def log_probabilities(self, words: list[str], p: np.ndarray) -> np.ndarray:
        """Log probability of each word (row) under each language (column) of ``p``."""
        padded = np.vstack([p, np.zeros(p.shape[1])])  # number -1: no such piece
        out = np.zeros((len(words), p.shape[1]))
        for places, pieces in self.groups(words):
            last = max(end for _, end in pieces)
            forward = [np.zeros((len(places), p.shape[1])) for _ in range(last + 1)]
            forward[0] += 1
            for (start, end), piece in pieces.items():  # starts ascend, so forward[start] is complete
                forward[end] += forward[start] * padded[piece]
            out[places] = np.log(np.maximum(forward[last], 1e-300))
        return out

    def expected_counts(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each piece is used (row), per language (column), when all pieces are alike.

        ``weights`` says how often each word occurs in each language.
        """
        p = 1.0 / self.size
        out = np.zeros((self.size, weights.shape[1]))
        for places, pieces in self.groups(words):
            last = max(end for _, end in pieces)
            forward, backward = np.zeros((2, last + 1, len(places)))
            forward[0] = backward[last] = 1
            for (start, end), piece in pieces.items():
                forward[end] += forward[start] * (piece >= 0) * p
            for (start, end), piece in reversed(pieces.items()):
                backward[start] += backward[end] * (piece >= 0) * p
            for (start, end), piece in pieces.items():
                used = forward[start] * p * backward[end] / forward[last]
                there = np.flatnonzero(piece >= 0)
                for k in range(weights.shape[1]):
                    out[:, k] += np.bincount(piece[there], used[there] * weights[places[there], k], self.size)
        return out


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters."""
    return _words(text.lower())


@dataclass
class LanguageModel:
    """Piece probabilities: a row per piece, a column per language."""

    pieces: list[str]
    languages: list[str]
    probabilities: np.ndarray


def fit_languages(docs: DataFrame, model_path: str, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns the piece probabilities of every language in ``lang_col`` from all rows.

    Pieces are counted in proportion to the share of segmentations that use them. Each task
    adds up its own rows, so only sums per piece and language are shuffled and brought back:
    their number is bounded by the vocabulary, not by the corpus. Rows without a language or
    text are left out; without any row the model knows no language.
    """
    spark = docs.sparkSession
    pieces = vocabulary_pieces(model_path)
    shared = spark.sparkContext.broadcast(pieces)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, sums = Lattice(shared.value), {}
        counts: dict[str, Counter] = {}

        def add() -> None:
            words = list(set().union(*counts.values()))
            languages = sorted(counts)
            weights = np.array([[counts[k][w] for k in languages] for w in words], float).reshape(-1, len(languages))
            for k, column in zip(languages, lattice.expected_counts(words, weights).T):
                sums[k] = sums.get(k, 0) + column
            counts.clear()

        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                counts.setdefault(lang, Counter()).update(words_of(text))
            if sum(map(len, counts.values())) > 300_000:
                add()
        if counts:
            add()
        for lang, column in sums.items():
            used = np.flatnonzero(column)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(column[used])],
                                             ["lang", "piece", "n"])

    rows = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
            .mapInArrow(count, "lang string, piece long, n double")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    n = np.full((len(pieces) + 1, len(languages)), 0.1)  # so that no piece is impossible
    n[rows["piece"], [languages.index(k) for k in rows["lang"]]] += rows["n"]
    return LanguageModel(pieces, languages, n / n.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of every whole text and its share of the total likelihood.

    Columns ``id_col``, ``lang_pred``, ``score``; other input columns are left out. A null text
    or one without letters is ``und`` with score 0, and so is every text if the model knows no
    language. Of equally likely languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        lattice, number, scores = Lattice(m.pieces), {}, np.zeros((0, len(m.languages)))
        for batch in batches:
            texts = [words_of(t) if m.languages and any(map(str.isalpha, t or "")) else [] for t in batch.column(1).to_pylist()]
            if len(number) > 1_000_000:
                number, scores = {}, scores[:0]
            new = list(set().union(*texts).difference(number))
            number.update(zip(new, range(len(number), len(number) + len(new))))
            scores = np.vstack([scores, lattice.log_probabilities(new, m.probabilities)])
            best, shares = [], []
            for words in texts:
                if not words:
                    best.append(UNDETERMINED), shares.append(0.0)
                    continue
                total = scores[np.fromiter(map(number.__getitem__, words), np.int64, len(words))].sum(axis=0)
                k = int(total.argmax())
                best.append(m.languages[k]), shares.append(float(1 / np.exp(total - total[k]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()), pa.array(shares, pa.float64())],
                                             ["id", "lang_pred", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return texts.mapInArrow(identify, schema).withColumnRenamed("id", id_col)
