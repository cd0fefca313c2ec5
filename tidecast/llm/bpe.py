"""Exact byte-pair encoding in linear time, and decoding through an offset table.

The usual encoder merges the best pair of neighbours again and again. Its result has a
simpler description: it is the only way to cut a word into tokens such that every two
neighbours, encoded together, stay the same two tokens. So the encoder walks the word from
the left, takes the longest token that an Aho-Corasick automaton found at that place and
that is compatible with the token before it, and steps back where nothing fits. A place
that once failed is never tried again, which keeps the walk linear.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from tidecast.llm.memo import Memo

WORD_END = "\x00"  # stands for the end-of-word suffix; no byte is written with this character
REMEMBERED = 300_000


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a tokenizer file, with the tables that encoding needs."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(self._inner(a), self._inner(b)): i for i, (a, b) in enumerate(pairs)}
        self.ids = {self._inner(t): i for t, i in model["vocab"].items() if t not in self.special}
        self.names = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.matches = ahocorasick.Automaton()
        for token in self.ids:
            if self.merge(token) == [token]:  # others never come out of an encoding
                self.matches.add_word(token, token)
        self.matches.make_automaton()
        self.compatible = Memo(lambda pair: self.merge(pair[0] + pair[1]) == list(pair), REMEMBERED)

    def _inner(self, token: str) -> str:
        return token[: -len(self.suffix)] + WORD_END if self.suffix and token.endswith(self.suffix) else token

    def merge(self, text: str) -> list[str]:
        """Encoding by definition: merge the pair of lowest rank, leftmost first, until none is left."""
        parts = list(text)
        if len(parts) > 1 and parts[-1] == WORD_END:
            parts[-2:] = [parts[-2] + WORD_END]
        while len(parts) > 1:
            ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.rank):
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, written in byte characters."""
        if not word:
            return []
        text = word + WORD_END if self.suffix else word
        if text in self.ids and self.matches.exists(text):
            return [self.ids[text]]
        starts: list[list[str]] = [[] for _ in text]  # tokens at each place, shortest first
        for end, token in self.matches.iter(text):
            starts[end + 1 - len(token)].append(token)
        found: list[str] = []
        at, left = 0, [list(starts[0])]  # left: what is still to be tried at each step
        failed = bytearray(len(text) + 1)
        while at < len(text):
            options = left[-1]
            while options:
                token = options.pop()
                if not failed[at + len(token)] and (not found or self.compatible[found[-1], token]):
                    found.append(token)
                    at += len(token)
                    left.append(list(starts[at]) if at < len(text) else [])
                    break
            else:
                if not found:
                    raise ValueError(f"the vocabulary can't write {word!r}")
                failed[at] = 1
                left.pop()
                at -= len(found.pop())
        return [self.ids[t] for t in found]


#: Printable ASCII and the accented letters of Western Europe.
_common = regex.compile("[!-~À-ÖØ-öø-ÿ]*").fullmatch


class Codec:
    """Encodes and decodes whole texts as the tokenizers library does for the same file."""

    def __init__(self, spec: str):
        self.vocabulary = v = Vocabulary(spec)
        library = Tokenizer.from_str(spec)
        data = json.loads(spec)
        steps = (data["pre_tokenizer"] or {}).get("pretokenizers", [])
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or data["decoder"] or not steps[0]["invert"]:
            raise ValueError("expected a tokenizer that splits by a pattern into byte-level words and has no decoder")
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.lower = str.lower if self.normalize("AÉ") == "aé" else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.words = regex.compile(steps[0]["pattern"]["Regex"]).findall
        # Special tokens stand in the raw text and are taken out before anything else.
        self.specials = regex.compile("(" + "|".join(map(regex.escape, v.special)) + ")").split if v.special else None
        letters = byte_characters()
        self.letters = [letters[b] for b in range(256)]
        self.of_word = Memo(self._word, REMEMBERED)
        self.of_chunk = Memo(self._chunk, REMEMBERED)
        # Decoding joins token strings by spaces: one buffer holds them all, each with its space.
        named = [(v.names.get(i, "") + " ").encode() for i in range(max(v.names) + 1)]
        self.buffer = np.frombuffer(b"".join(named), np.uint8)
        self.offsets = np.cumsum([0, *map(len, named)])

    def _word(self, word: str) -> bytes:
        """Ids of a word in byte characters."""
        return np.array(self.vocabulary.encode_word(word), "<u4").tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Ids of text without spaces. Rare characters go through the library, whose Unicode tables may differ."""
        if _common(chunk):
            words = ["".join(map(self.letters.__getitem__, w.encode())) for w in self.words(self.lower(chunk))]
        else:
            words = [w for w, _ in self.split(self.normalize(chunk))]
        return b"".join(map(self.of_word.__getitem__, words))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text. Words end at spaces and line ends, so each run between them is encoded once."""
        ids = []
        for i, part in enumerate(self.specials(text) if self.specials else [text]):
            if i % 2:
                ids.append(np.array([self.vocabulary.special[part]], "<u4").tobytes())
            else:
                ids.extend(map(self.of_chunk.__getitem__, part.replace("\n", " ").split(" ")))
        return np.frombuffer(b"".join(ids), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of token ids: slices of the buffer, gathered in one step."""
        if not len(ids):
            return b""
        start = self.offsets[ids]
        length = self.offsets[ids + np.uint32(1)] - start
        ends = np.cumsum(length)
        return self.buffer[np.arange(ends[-1]) + np.repeat(start - ends + length, length)].tobytes()[:-1]


def read_spec(path: str) -> str:
    with open(os.fspath(path), encoding="utf-8") as f:
        return f.read()


def _per_text(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, fields: str, values) -> DataFrame:
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {fields}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):  # token ids of a slice at a time
                part = batch.slice(at, 1000)
                columns = zip(*(values(codec, t.as_py()) for t in part.column(1)))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)],
                                                 [f.split()[0] for f in schema.split(", ")])

    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)


_codecs: dict[str, Codec] = {}


def codec_of(spec: str) -> Codec:
    """The codec of a tokenizer file, kept while its Python worker lives."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(spec)
    return _codecs[key]


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``id_col`` and ``ids``, one row per input row.

    A null text counts as empty and gives an empty list. Other input columns are left out.
    """
    return _per_text(docs, tokenizer_path, id_col, text_col, "ids array<int>",
                     lambda codec, text: (codec.encode(text).astype(np.int32),))


def decode_ids(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Texts of token ids: ``id_col`` and ``text``; null ids give an empty text."""
    spec = encoded.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(spec.value)
        for batch in batches:
            texts = [codec.decode(np.array(ids.as_py() or [], np.uint32)).decode() for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)


def round_trip(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes and decodes every text and returns digests of both, to compare tokenizers or runs.

    Columns: ``id_col``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (of the decoded text in UTF-8). Null texts count
    as empty; other input columns are left out.
    """
    def digests(codec: Codec, text: str):
        ids = codec.encode(text)
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()

    return _per_text(docs, tokenizer_path, id_col, text_col,
                     "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
