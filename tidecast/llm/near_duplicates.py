"""Near-duplicate documents by weighted minwise signatures of their word windows.

A document is a set of five-word windows. A window weighs 1, and 1 more each time the number of
its occurrences doubles, so that a phrase repeated endlessly doesn't drown the text. Two documents
are near duplicates if their weighted Jaccard similarity (the sum of smaller weights over the
sum of larger ones) reaches a threshold. Signatures find the candidates: every unit of weight
is a region that hashed darts fall into, each with a rank and a coordinate, and the dart of
lowest rank at each coordinate is kept. Equal weight in two documents receives equal darts, so
a coordinate agrees with the probability of the similarity. Only darts below a rank that
leaves a few per coordinate are thrown, whatever the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidecast.llm.groups import group_similar, saved, scratch, shared_keys, spread
from tidecast.llm.memo import Memo
from tidecast.llm.words import hash_words, mix

WINDOW = 5
SIMILARITY = 0.8
#: A pair at the threshold shares none of 26 bands of 6 coordinates in 4 of 10,000 cases.
BANDS, ROWS = 26, 6
#: Coordinates of the longer signature for texts that need a closer look.
CLOSER = 1024
#: Darts thrown together, which bounds memory.
DARTS_AT_ONCE = 500_000

_STEP = np.uint64(0x9E3779B97F4A7C15)  # any large odd number


def windows(text: str | None) -> np.ndarray:
    """Sorted hashes of all five-word windows; a shorter text is one window, one without words has none."""
    h, _ = hash_words((text or "").lower())
    if not len(h):
        return h
    size = min(WINDOW, len(h))
    found = np.zeros(len(h) - size + 1, np.uint64)
    for k in range(size):
        found = found * _STEP + h[k : len(h) - size + 1 + k]
    return np.sort(found)


def units_of_weight(found: np.ndarray) -> np.ndarray:
    """A hash for every unit of weight, which is the same in all texts that have it.

    The first, second, fourth, eighth... occurrence of a window is a unit.
    """
    first = np.r_[True, found[1:] != found[:-1]]
    places = np.arange(len(found))
    nth = places - np.maximum.accumulate(np.where(first, places, 0)) + 1
    counted = nth & (nth - 1) == 0
    return mix(found[counted] + nth[counted].astype(np.uint64) * _STEP)


def signatures(texts: list[np.ndarray], size: int) -> np.ndarray:
    """The dart of lowest rank at each of ``size`` coordinates; a row for every text's units, of which there must be some."""
    lowest = np.zeros((len(texts), size), np.uint64)
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    limit = size * (np.log(size) + 2) / np.maximum(length, 1)
    left = np.arange(len(texts))
    while len(left):
        darts_before = np.cumsum(length[left] + 10 * size)
        for part in np.split(left, np.flatnonzero(np.diff(darts_before // DARTS_AT_ONCE)) + 1):
            kept, ranks, owners = [], [], []
            state, owner = np.concatenate([texts[k] for k in part]), np.repeat(part, length[part])
            rank = np.zeros(len(state))
            while len(state):  # ranks of one region's darts: a Poisson process
                state = mix(state + _STEP)
                rank = rank - np.log((state >> np.uint64(11)) * 2.0**-53 + 2.0**-54)
                below = np.flatnonzero(rank < limit[owner])
                state, rank, owner = state[below], rank[below], owner[below]
                kept.append(state), ranks.append(rank), owners.append(owner)
            order = np.argsort(np.concatenate(ranks))[::-1]
            darts = np.concatenate(kept)[order]
            # Of equal places the last one, of lowest rank, stays.
            lowest[np.concatenate(owners)[order], mix(darts ^ _STEP) % np.uint64(size)] = darts
        left = left[(lowest[left] == 0).any(axis=1)]
        limit[left] *= 2
    return lowest


def band_keys(kept: np.ndarray) -> np.ndarray:
    """A key for each band of a signature."""
    parts, key = kept.reshape(BANDS, ROWS), np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key * _STEP + parts[:, k])
    return key.view(np.int64)


def low_bits(kept: np.ndarray) -> np.ndarray:
    """One bit per coordinate of a signature, packed into whole numbers."""
    return np.packbits(np.pad((kept & np.uint64(1)).astype(np.uint8), (0, -len(kept) % 64))).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two results of `units_of_weight`."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(1, len(a) + len(b) - common)


def _similar_texts(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` whose texts reach the threshold."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = Memo(lambda text: units_of_weight(windows(text)), 100)  # one text often has many partners in a row
        with np.errstate(over="ignore"):
            for batch in batches:
                near = [similarity(units[x.as_py()], units[y.as_py()]) >= SIMILARITY for x, y in zip(batch.column(2), batch.column(3))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    left, right = (texts.select(F.col("id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    both = spread(pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b"))
    return both.mapInArrow(compare, both.select("a", "b").schema)


def _plausible(a: Column, b: Column) -> Column:
    """Whether two texts can reach the threshold, from their weight and the bits of their signatures.

    Texts of too different weight can't. Bits differ at half of the coordinates that do: at the
    threshold a tenth of them, and more than four standard deviations above that in 1 of 30,000 pairs.
    """
    def few_differ(size: int) -> Column:
        differ = sum((F.bit_count(a["bits"][k].bitwiseXOR(b["bits"][k])) for k in range(-(-size // 64))), F.lit(0))
        share = (1 - SIMILARITY) / 2
        return differ <= int(size * share + 4 * (size * share * (1 - share)) ** 0.5)

    same_weight = F.least(a["size"], b["size"]) >= SIMILARITY * F.greatest(a["size"], b["size"])
    return same_weight & F.when(F.size(a["bits"]) == CLOSER // 64, few_differ(CLOSER)).otherwise(few_differ(BANDS * ROWS))


def _closer_traits(texts: DataFrame) -> DataFrame:
    """Weight and longer signatures of texts: ``id`` and ``traits``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                units = [units_of_weight(windows(t.as_py())) for t in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(map(len, units), pa.int32()),
                     pa.array([low_bits(x) for x in signatures(units, CLOSER)], pa.list_(pa.int64()))], ["id", "size", "bits"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(sign, f"id {kind}, size int, bits array<bigint>").select("id", F.struct("size", "bits").alias("traits"))


def _digest(text: str) -> Column:
    """What equal texts have in common; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def _text_groups(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """``id`` and ``digest`` of every row, and a row per distinct text.

    Those have the text's ``digest``, its ``group``, its smallest id ``first`` and its number of rows ``n``.
    """
    rows = docs.select(F.col(id_col).alias("id"), _digest(text_col).alias("digest"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, digest binary, keys array<bigint>, size int, bits array<bigint>"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        with np.errstate(over="ignore"):
            for batch in batches:
                units = [units_of_weight(windows(t.as_py())) for t in batch.column(2)]
                thrown = iter(signatures([u for u in units if len(u)], BANDS * ROWS))
                kept = [next(thrown) if len(u) else none for u in units]
                keys, bits = ([f(k) if len(k) else none for k in kept] for f in (band_keys, low_bits))
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, longs),
                                                  pa.array(map(len, units), pa.int32()), pa.array(bits, longs)],
                                                 ["id", "digest", "keys", "size", "bits"])

    with scratch(docs.sparkSession):
        signed = saved(rows.mapInArrow(sign, schema))
        # Equal texts are one item, known by its digest: ids may be missing or repeat.
        items = saved(signed.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"), F.first(F.struct("keys", "size", "bits")).alias("i"))
                      .select(F.col("digest").alias("id"), "first", "n", "i.*"))
        keys = shared_keys(items.select("id", F.explode("keys").alias("key")), items.select("id", F.struct("size", "bits").alias("traits")))
        wanted = items.join(keys.select("id").distinct(), "id", "left_semi").select("id", "first")
        texts = saved(rows.join(wanted, (rows["digest"] == wanted["id"]) & rows["id"].eqNullSafe(wanted["first"]), "left_semi")
                      .select(F.col("digest").alias("id"), "text").dropDuplicates(["id"]))
        groups = group_similar(keys, _plausible, lambda pairs: _similar_texts(texts, pairs),
                               lambda ids: _closer_traits(texts.join(ids, "id")))
        return saved(signed.select("id", "digest"), stays=True), saved(items.join(groups, "id", "left").select(
            F.col("id").alias("digest"), F.coalesce("component", "id").alias("group"), "first", "n"), stays=True)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of every document: ``id_col``, ``group_id`` (the smallest id in it) and ``group_size``.

    Documents are in one group if a chain of near duplicates connects them; equal texts always
    are. A null text counts as empty, and texts without words are grouped only if they are equal.
    Rows that repeat an id with another text are rows of their own. ``group_id`` is null only if no
    document of the group has an id. Other columns are left out.
    """
    rows, texts = _text_groups(docs, id_col, text_col)
    groups = texts.groupBy("group").agg(F.min("first").alias("group_id"), F.sum("n").alias("group_size"))
    known = saved(texts.join(groups, "group").select("digest", "group_id", "group_size"))
    return rows.join(known, "digest").select(F.col("id").alias(id_col), "group_id", "group_size")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of every group of near duplicates, with all columns: that of the smallest id, if any has one."""
    rows, texts = _text_groups(docs, id_col, text_col)
    stays = (texts.groupBy("group").agg(F.min(F.struct(F.col("first").isNull().alias("unknown"), "first", "digest")).alias("s"))
             .select(F.col("s.first").alias("_first"), F.col("s.digest").alias("_digest")))
    same = F.col("id").eqNullSafe(F.col("_first")) & (F.col("digest") == F.col("_digest"))
    stays = saved(rows.join(stays, same).groupBy("_first", "_digest").agg(F.count("*").alias("_n")))
    found = docs.join(stays, F.col(id_col).eqNullSafe(F.col("_first")) & (_digest(text_col) == F.col("_digest")))
    return (found.where("_n = 1").union(found.where("_n > 1").dropDuplicates(["_digest"]))).select(*docs.columns)
