"""Benchmark passages inside documents, verbatim or nearly.

A passage can stand anywhere in a document, so documents are cut into short windows of words
without gaps between them, and items into windows that begin at every word. The edits that a
near copy may have leave a run of words unchanged that is long enough to hold a whole window
of the document, wherever the copy begins. Windows are compared by SimHash: fingerprints of 60 bits in four blocks, so two
that differ in at most three bits agree in a block and meet in a join on it. A match says
where in the document the item would begin; the words there are then compared with the item
itself. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from tidecast.llm.groups import saved

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 3
MIN_ITEM_WORDS = 8
#: An item of ten words or more keeps nine in a row at the least similarity, which hold a whole window.
WINDOW = 5
#: Windows of items that are sent to every task; more are joined by shuffling.
BROADCAST_ROWS = 200_000
_EVERY_FOURTH = 0x0111111111111111  # one bit in each of 15 groups of four


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Lower-case words without punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _fingerprint(hashes: Column, start: Column, size: int) -> Column:
    """SimHash of ``size`` words: bits that more than half of their hashes have.

    Fifteen counters of four bits are added at once, in each of four numbers.
    """
    more = _EVERY_FOURTH * (7 - size // 2)  # lifts a count above half to 8, the highest bit of its counter
    parts = []
    for k in range(4):
        total = F.lit(more)
        for i in range(size):
            total = total + F.shiftrightunsigned(F.get(hashes, start + i), k).bitwiseAND(F.lit(_EVERY_FOURTH))
        parts.append(F.shiftleft(F.shiftrightunsigned(total, 3).bitwiseAND(F.lit(_EVERY_FOURTH)), k))
    return parts[0].bitwiseOR(parts[1]).bitwiseOR(parts[2]).bitwiseOR(parts[3])


def _windows(words: Column, size: int, stride: int) -> Column:
    """Array of the start and fingerprint of every ``stride``-th window."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _let(hashes, lambda h: F.when(F.size(h) >= size, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - size, F.lit(0)), F.lit(stride)),
        lambda i: F.struct(i.alias("start"), _fingerprint(h, i, size).alias("bits")))))


def _blocks(rows: DataFrame) -> DataFrame:
    """A row for each of the four blocks of 15 bits."""
    bits = F.col("w.bits")
    keys = F.array(*(F.shiftrightunsigned(bits, 15 * k).bitwiseAND(F.lit(0x7FFF)) + (k << 15) for k in range(4)))
    return rows.select("*", F.explode(keys).alias("block"))


def _similarity(a: Column, b: Column) -> Column:
    """Characters in the word windows that both have, as a share of those in either."""
    shingles = lambda w: F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE + 1, F.lit(1))), lambda i: F.array_join(F.slice(w, i, F.lit(SHINGLE)), " ")))
    weight = lambda x: F.aggregate(x, F.lit(0), lambda n, s: n + F.char_length(s))
    return _let(shingles(a), lambda x: _let(shingles(b), lambda y: weight(F.array_intersect(x, y)) / F.greatest(weight(F.array_union(x, y)), F.lit(1))))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items that documents contain: one row per document and item.

    Columns ``id_col``, ``item_col``, ``start`` (number of the word where the best match begins, from
    0) and ``similarity``, 0.8 or more. Items of fewer than eight words can't be told from chance
    and are left out; so are null texts. Equal items are found each under its own id. Rows that
    repeat a document's id count as one document. Other columns are ignored.
    """
    items = saved(benchmark.select(F.col(item_col).alias("item"), words_of(F.col(item_text_col)).alias("words"))
                  .where(F.size("words") >= MIN_ITEM_WORDS).distinct())
    shortest = items.agg(F.min(F.size("words"))).first()[0] or MIN_ITEM_WORDS
    stride = min(WINDOW, shortest - WINDOW)  # items of eight or nine words keep one word less than they have
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())

    sought = _blocks(items.select("item", F.explode(_windows(F.col("words"), WINDOW, 1)).alias("w")))
    sought = saved(sought.select("block", F.col("w.bits").alias("item_bits"), "item", F.col("w.start").alias("offset")))
    if sought.count() <= BROADCAST_ROWS:
        sought = F.broadcast(sought)
    cut = _blocks(texts.select("id", F.explode(_windows(words_of(F.col("text")), WINDOW, stride)).alias("w")))
    near = F.bit_count(F.col("w.bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS
    found = saved(cut.join(sought, (cut["block"] == sought["block"]) & near)
                  .select("id", "item", F.greatest(F.col("w.start") - F.col("offset"), F.lit(0)).alias("start")).distinct())

    places = (found.join(items.select("item", F.size("words").alias("length")), "item")
              .groupBy("id").agg(F.collect_set(F.struct("item", "start", "length")).alias("places")))
    excerpts = _let(words_of(F.col("text")), lambda w: F.transform("places", lambda p: F.struct(
        p["item"].alias("item"), p["start"].alias("start"), F.slice(w, p["start"] + 1, p["length"]).alias("words"))))
    there = texts.join(places, "id").select("id", F.explode(excerpts).alias("p")).select("id", "p.*")
    compared = there.join(items.select("item", F.col("words").alias("sought")), "item").select(
        "id", "item", "start", _similarity(F.col("words"), F.col("sought")).alias("similarity"))
    return (compared.where(F.col("similarity") >= SIMILARITY).groupBy("id", "item")
            .agg(F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start"), F.max("similarity").alias("similarity"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "start", "similarity"))
