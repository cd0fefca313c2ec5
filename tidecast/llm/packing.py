"""Packs tokenized documents into training sequences of a fixed length, leaving little of them empty.

Best-fit decreasing takes the pieces from the longest to the shortest and puts each into the
open sequence with the least room that still holds it. What it does depends only on how many
pieces there are of each length, never on which ones. So Spark counts the lengths, the plan is
made for all pieces of one length at a time, and every piece then looks up its place by its
number among those of its length. The plan stays as small as the range of lengths, while the
result is that of packing the whole corpus piece by piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from tidecast.llm.bpe import read_spec
from tidecast.llm.groups import saved

REMEMBERED = 600_000  # words whose ids a worker keeps
SHORT_WORD = 64  # longer ones are encoded anew each time


class WordIds:
    """Encodes texts by their words, asking the tokenizer only for those not seen lately.

    Holds for tokenizers whose tokens never reach across a space, as those with word ends.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if not self.tokenizer.encode("a b", add_special_tokens=False).ids == self._ids(["a"])[0] + self._ids(["b"])[0]:
            raise ValueError("the tokenizer's tokens depend on the words around them")
        self.known: dict[str, bytes] = {}

    def _ids(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*split).difference(self.known))
        ids = {word: np.array(found, "<u4").tobytes() for word, found in zip(new, self._ids(new))}
        self.known.update(ids)
        encoded = [b"".join(map(self.known.__getitem__, words)) for words in split]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in ids:
            if len(word) > SHORT_WORD:
                self.known.pop(word, None)
        return encoded


@lru_cache(maxsize=1)
def word_ids(spec: str) -> WordIds:
    """The encoder of a tokenizer file, kept while its Python worker lives."""
    return WordIds(spec)


def cut_texts(docs: DataFrame, tokenizer_path: str, limit: int = 4096, end_id: int = 1,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, closed by ``end_id`` and cut into pieces of at most ``limit`` tokens.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (tokens of the text before the piece),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers, as token files hold them).
    A null text counts as empty, so it gives one piece that holds ``end_id`` alone. Repeated rows
    and null ids stay as they are; other input columns are left out.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    end, width = np.array([end_id], "<u4").tobytes(), 4 * limit

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [found + end for found in words.encode(part.column(1).to_pylist())]
                places = [(row, start) for row, found in enumerate(ids) for start in range(0, len(found), width)]
                rows, starts = np.array(places).T
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array((starts // width).astype(np.int32)), pa.array(starts // 4),
                     pa.array([ids[row][start:start + width] for row, start in places], pa.binary())],
                    ["id", "piece", "start", "ids"])

    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(cut, f"id {kind}, piece int, start long, ids binary")
            .select(F.col("id").alias(id_col), "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), "ids"))


class RoomTree:
    """A segment tree over the room that open sequences have left, 0 to ``limit`` tokens."""

    def __init__(self, limit: int):
        self.width = 1 << limit.bit_length()
        self.open = [0] * (2 * self.width)  # groups of open sequences below each node
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(limit + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.width
        while node:
            self.open[node] += change
            node //= 2

    def add(self, room: int, first: int, n: int) -> None:
        """Opens ``n`` sequences numbered from ``first`` that have ``room`` left."""
        if n and room:
            self.groups[room].append((first, n))
            self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Room, first number and size of a group of sequences with the least room for ``length``."""
        node = length + self.width
        while not self.open[node]:
            while node & 1:  # a right child: nothing more to the right below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.width
        self._count(room, -1)
        return room, *self.groups[room].pop()


class Placement(NamedTuple):
    """From the ``index``-th piece of this length on: ``each`` pieces per sequence, from ``offset`` in ``sequence`` on."""
    length: int
    index: int
    each: int
    sequence: int
    offset: int


def best_fit(counts: dict[int, int], limit: int) -> list[Placement]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length, in order of length and index.

    A sequence that takes one piece is then the tightest for the next of the same length until it
    is full, and sequences with equal room fill alike. So each step handles a group of them.
    """
    tree, placed, used = RoomTree(limit), [], 0
    for length in sorted(counts, reverse=True):
        index, left = 0, counts[length]
        while left:
            found = tree.take_tightest(length)
            if found is None:
                found = limit, used, -(-left // (limit // length))
                used += found[2]
            room, first, n = found
            each = room // length
            full = min(n, left // each)
            if full:
                placed.append(Placement(length, index, each, first, limit - room))
                tree.add(room - each * length, first, full)
                index, left = index + full * each, left - full * each
            if full < n and left:  # fewer than fill one more sequence
                placed.append(Placement(length, index, left, first + full, limit - room))
                tree.add(room - left * length, first + full, 1)
                full, left = full + 1, 0
            tree.add(room, first + full, n - full)
    return sorted(placed)


def place_pieces(pieces: DataFrame, limit: int = 4096) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of a given ``length`` of 1 to ``limit`` tokens.

    Pieces fill each sequence from offset 0 without gaps. Every row gets a place of its own, equal
    rows too. Input columns of these two names are replaced. No pieces give no rows.
    """
    @F.pandas_udf("long")
    def number(lengths: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(limit + 1, np.int64)
        for batch in lengths:
            yield batch.groupby(batch).cumcount() + seen[batch]
            seen += np.bincount(batch, minlength=limit + 1)

    row = F.struct(*(c for c in pieces.columns if c not in ("sequence_id", "offset")))
    numbered = saved(pieces.select(row.alias("row"), "length").withColumn("nth", number.asNondeterministic()("length"))
                     .withColumn("task", F.spark_partition_id()))
    # Numbers within a task become numbers within the table, once the counts of earlier tasks are added.
    of_task = saved(numbered.groupBy("length", "task").agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = of_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    counts = {r.length: r.n for r in of_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `limit` rows
    plan = pieces.sparkSession.sparkContext.broadcast(np.array(best_fit(counts, limit), np.int64).reshape(-1, 5).T)

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(length: pd.Series, index: pd.Series) -> pd.DataFrame:
        lengths, firsts, each, sequence, offset = plan.value
        span = firsts.max() + index.max() + 1
        step = np.searchsorted(lengths * span + firsts, length * span + index, "right") - 1
        sequences, within = np.divmod(index - firsts[step], each[step])
        return pd.DataFrame({"sequence_id": sequence[step] + sequences, "offset": offset[step] + within * length})

    placed = numbered.join(before, ["length", "task"]).withColumn("place", look_up("length", F.col("nth") + F.col("before")))
    return placed.select("row.*", "place.*")


def join_sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``n_pieces`` and ``ids`` of all pieces in their order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # at most `limit` pieces
    return (placed.groupBy("sequence_id").agg(pieces.alias("pieces"))
            .select("sequence_id", F.size("pieces").alias("n_pieces"),
                    F.aggregate("pieces", F.lit(b""), lambda joined, p: F.concat(joined, p["ids"])).alias("ids")))
