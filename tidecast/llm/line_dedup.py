"""Removal of lines that repeat, exactly or nearly, across a corpus.

Lines are normalised (lower case, digits alike, no punctuation), so many repeats are equal and
collapse at once. Others repeat a line if at most one word in five was inserted, deleted or
replaced. One such edit destroys two word pairs at most, so of a line's word pairs only a known
number can be missing in a similar line. If each line is known by its rarest word pairs, one
more than that number, similar lines always have one of them in common. The lines that do are
candidates; edit distance decides. Of each connected group the first occurrence stays.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tidecast.llm.groups import briefly_saved, connected_components, merged_components, saved, scratch, spread
from tidecast.llm.words import hash_plain_words, mix

#: Similar lines have at most one edit for so many words of the longer one.
WORDS_PER_EDIT = 5
#: Lines of fewer words repeat only if they are equal: no longer line is within one edit's reach either.
FUZZY_WORDS = WORDS_PER_EDIT - 1
#: One document in so many is read to learn which words and word pairs are common.
#: This decides how many lines meet without being similar, not which similar ones are found.
SAMPLE = 8
#: Words and word pairs are counted in tables of so many places, by bits of their hashes.
WORD_BITS, PAIR_BITS = 20, 22

#: Lines under one word pair are paired with each other up to this number, else with the most central one first.
FEW = 4
#: Word pairs are dealt into so many parts. They meet in a few passes, so that less lies on disk at a time.
PARTS, PASSES = 256, 2
#: Lines under one word pair that a task compares with each other; more are dealt into blocks, and every two blocks meet.
BLOCK = 4096

#: Characters whose lines are read at a time, and lines whose word pairs are sorted at a time.
AT_ONCE, LINES_AT_ONCE = 1_000_000, 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)  # any large odd number
#: A word pair's key: 7 bits for how common it is, above 37 bits of its hash.
_KEY_BITS, _HASH_BITS = 44, 37


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray, bytes, bytes]:
    """What becomes of every character, and which ones vanish; the same for ASCII, as `bytes.translate` takes them."""
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    becomes, gone = np.arange(len(every), dtype="<u4"), np.zeros(len(every), bool)
    for pattern, other in ((r"\d", "0"), (r"[^\S\x00-\x7f]", " ")):
        becomes[[found.start() for found in re.finditer(pattern, every)]] = ord(other)
    for found in re.finditer(r"[^\w\s]+|_", every):
        gone[found.start() : found.end()] = True
    return becomes, gone, bytes([*becomes[:128].tolist(), *range(128, 256)]), bytes(np.flatnonzero(gone[:128]).tolist())


def normalized(text: str) -> str:
    """Lower case without punctuation, every digit a zero; white space stays, as a plain space if it is not ASCII."""
    becomes, gone, ascii_becomes, ascii_gone = _characters()
    text = text.lower()
    if text.isascii():
        return text.encode().translate(ascii_becomes, ascii_gone).decode()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return becomes[codes[~gone[codes]]].tobytes().decode("utf-32-le", "surrogatepass")


def _hashed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of normalised texts, and the number of words in each line."""
    return hash_plain_words("\n".join(texts))


def line_hashes(words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A number for every line, from the hashes of its words."""
    ends, data = np.cumsum(size).tolist(), memoryview(words).cast("B")
    return np.array([xxhash.xxh3_64_intdigest(data[8 * a : 8 * b]) for a, b in zip([0, *ends], ends)], np.uint64).view(np.int64)


def word_pairs(words: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash for every two neighbouring words of a line, the place of the first and the line's number.

    ``size`` has the words of each line.
    """
    line = np.repeat(np.arange(len(size)), size)
    inside = np.flatnonzero(line[1:] == line[:-1])
    return mix(words[inside] * _STEP + words[inside + 1]), inside, line[inside]


def _place(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Place of each hash in a table of counts."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def rarest_pairs(words: np.ndarray, size: np.ndarray, of_word: np.ndarray, of_pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """So many of each line's rarest word pairs that every similar line has one of them too.

    ``of_word`` and ``of_pair`` say how common words and pairs are, by a logarithm; a pair of rare
    words is rare, even if a sample cannot tell. Returns keys of pairs and line numbers, sorted by line.
    """
    pairs, at, line = word_pairs(words, size)
    common = of_word[_place(words, WORD_BITS)]
    rank = np.minimum(common[at] + common[at + 1] + of_pair[_place(pairs, PAIR_BITS)], 127).astype(np.uint64)
    low = np.uint64((1 << _HASH_BITS) - 1)
    keys = line.astype(np.uint64) << np.uint64(_KEY_BITS) | rank << np.uint64(_HASH_BITS) | pairs & low
    keys.sort()
    # A longer partner may have one edit more than this line's own length allows. It is an
    # insertion then, which destroys a single pair.
    lost = 2 * (size // WORDS_PER_EDIT) + (size % WORDS_PER_EDIT == WORDS_PER_EDIT - 1)
    n_pairs = np.maximum(size - 1, 0)
    nth = np.arange(len(keys)) - np.repeat(np.cumsum(n_pairs) - n_pairs, n_pairs)
    kept = nth <= np.repeat(lost, n_pairs)
    kept[1:] &= keys[1:] != keys[:-1]
    return keys[kept] & np.uint64((1 << _KEY_BITS) - 1), line[kept]


def odd_words(words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """256 bits for each line: a word flips one of them, so an edit changes two at most."""
    place = words >> np.uint64(56)
    flips = np.zeros((len(words), 4), np.uint64)
    flips[np.arange(len(words)), place >> np.uint64(6)] = np.uint64(1) << (place & np.uint64(63))
    return np.bitwise_xor.reduceat(flips, np.cumsum(size) - size, axis=0).view(np.int64)


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """The first column and the texts of the second, some at a time."""
    for batch in batches:
        first, texts, length = 0, [], 0
        for row, text in enumerate(batch.column(1), 1):
            texts.append(text.as_py())
            length += len(texts[-1])
            if length > AT_ONCE or row == batch.num_rows:
                yield batch.column(0).slice(first, row - first), texts
                first, texts, length = row, [], 0


def _commonness(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How common words and word pairs are in a sample of ``docs``: tables for `rarest_pairs`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((1 << WORD_BITS) + (1 << PAIR_BITS), np.int64)
        of_word, of_pair = counts[: 1 << WORD_BITS], counts[1 << WORD_BITS :]
        with np.errstate(over="ignore"):
            for _, texts in _in_parts(batches):
                words, size = _hashed([normalized(text) for text in texts])
                np.add.at(of_word, _place(words, WORD_BITS), 1)
                np.add.at(of_pair, _place(word_pairs(words, size)[0], PAIR_BITS), 1)
        often = np.flatnonzero(counts > 1 + (of_word.sum() >> 18))  # of one task, at most half a million places
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(counts[often])], ["place", "n"])

    some = docs.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0)
    counts = some.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    found = counts.orderBy(F.desc("n"), "place").limit(1 << 18).toArrow()
    level = np.zeros((1 << WORD_BITS) + (1 << PAIR_BITS), np.uint8)
    level[found["place"].to_numpy()] = 2 * np.log2(found["n"].to_numpy())
    return level[: 1 << WORD_BITS], level[1 << WORD_BITS :]


def _dealt(keys: np.ndarray, lines: np.ndarray) -> list[pa.Array]:
    """The ``part``, ``keys`` and ``owners`` of word pairs: a row for every part, with the numbers as bytes."""
    part = (keys % np.uint64(PARTS)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    ends = np.r_[0, np.cumsum(np.bincount(part, minlength=PARTS))]
    packed = lambda values: pa.Array.from_buffers(pa.binary(), PARTS, [
        None, pa.py_buffer((values.itemsize * ends).astype(np.int32)), pa.py_buffer(values[order])])
    return [pa.array(np.arange(PARTS, dtype=np.int32)), packed((keys // np.uint64(PARTS)).astype("<u4")), packed(lines.astype("<i8"))]


def _read_lines(docs: DataFrame) -> DataFrame:
    """Lines and the word pairs under which they meet, as rows of two kinds.

    A row per line with a word has its ``id``, ``pos`` and the ``line``'s hash. Lines that may be
    similar to others also have their ``size`` in words, and ``bits0`` to ``bits3`` that tell many
    dissimilar ones apart. The other rows have the ``keys`` of many word pairs and the hashes of the
    lines that have them, their ``owners``, for one ``part`` of all word pairs.
    """
    kind = docs.schema["id"].dataType.simpleString()
    names = ["id", "pos", "line", "size", "bits0", "bits1", "bits2", "bits3", "part", "keys", "owners"]
    kinds = [pa.int32(), pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.int32(), pa.binary(), pa.binary()]
    tables = docs.sparkSession.sparkContext.broadcast(_commonness(docs))

    def describe(ids: pa.Array, texts: list[str]) -> Iterator[pa.RecordBatch]:
        words, size = _hashed([normalized(text) for text in texts])
        lines = line_hashes(words, size)
        n_lines = np.array([text.count("\n") + 1 for text in texts])
        rows = np.repeat(np.arange(len(texts)), n_lines)
        places = np.arange(len(rows)) - np.repeat(np.cumsum(n_lines) - n_lines, n_lines)
        some = size > 0
        size, lines = size[some], lines[some]
        fuzzy = size >= FUZZY_WORDS
        words, sizes = words[np.repeat(fuzzy, size)], size[fuzzy]
        bits = np.zeros((len(size), 4), np.int64)
        if len(sizes):
            bits[fuzzy] = odd_words(words, sizes)
        columns = [ids.take(pa.array(rows[some])), places[some].astype(np.int32), lines, np.where(fuzzy, size, 0).astype(np.int32), *bits.T]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *(pa.nulls(len(size), k) for k in kinds[-3:])], names)

        lines, first = np.unique(lines[fuzzy], return_index=True)
        once = np.zeros(len(sizes), bool)
        once[first] = True
        words, sizes, lines = words[np.repeat(once, sizes)], sizes[once], lines[np.argsort(first)]
        ends = np.r_[0, np.cumsum(sizes)]
        for a in range(0, len(sizes), LINES_AT_ONCE):
            b = min(a + LINES_AT_ONCE, len(sizes))
            keys, line = rarest_pairs(words[ends[a] : ends[b]], sizes[a:b], *tables.value)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(PARTS, k) for k in (ids.type, *kinds[:-3])] + _dealt(keys, lines[a:b][line]), names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for ids, texts in _in_parts(batches):
                yield from describe(ids, texts)

    bits = ", ".join(f"bits{k} bigint" for k in range(4))
    return docs.mapInArrow(read, f"id {kind}, pos int, line bigint, size int, {bits}, part int, keys binary, owners binary")


def _meetings(dealt: DataFrame) -> DataFrame:
    """Different lines with a word pair in common, from the word pairs of `_read_lines`.

    Up to FEW lines give all their pairs ``a`` and ``b``, without a ``key``; a pair may come more than
    once. Of more lines each gives a row: itself as ``a``, the ``key`` and their number ``n``.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, keys, lines = [np.zeros(0, np.int64)], [np.zeros(0, "<u4")], [np.zeros(0, "<i8")]
        for batch in batches:
            for part, some, owners in zip(*(column.to_pylist() for column in batch.columns)):
                keys.append(np.frombuffer(some, "<u4"))
                lines.append(np.frombuffer(owners, "<i8"))
                parts.append(np.full(len(keys[-1]), part))
        key, line = np.concatenate(keys).astype(np.int64) * PARTS + np.concatenate(parts), np.concatenate(lines)
        order = np.argsort(key)
        key, line = key[order], line[order]
        same = np.r_[False, key[1:] == key[:-1], False]
        shared = same[1:] | same[:-1]
        key, line = key[shared[: len(key)]], line[shared[: len(key)]]
        order = np.lexsort((line, key))
        key, line = key[order], line[order]
        new = np.ones(len(key), bool)  # copies of a line have the same word pairs
        new[1:] = (key[1:] != key[:-1]) | (line[1:] != line[:-1])
        key, line = key[new], line[new]
        _, place, n = np.unique(key, return_inverse=True, return_counts=True)
        n = n[place].astype(np.int32)
        for step in range(1, FEW):
            first = np.flatnonzero((key[step:] == key[:-step]) & (n[step:] <= FEW))
            yield from batches_of(line[first], line[first + step], None, None)
        many = n > FEW
        yield from batches_of(line[many], None, key[many], n[many])

    def batches_of(*columns: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32()]
        for at in range(0, len(columns[0]), 100_000):
            size = min(100_000, len(columns[0]) - at)
            yield pa.RecordBatch.from_arrays([pa.nulls(size, k) if c is None else pa.array(c[at : at + size], k)
                                              for c, k in zip(columns, kinds)], ["a", "b", "key", "n"])

    return dealt.select("part", "keys", "owners").repartition("part").mapInArrow(meet, "a bigint, b bigint, key bigint, n int")


def _plausible(a: Column, b: Column) -> Column:
    """Whether lines can be similar: every edit changes their length by one at most, and two of their bits."""
    edits = F.floor(F.greatest(a["size"], b["size"]) / WORDS_PER_EDIT)
    differ = sum((F.bit_count(a[f"bits{k}"].bitwiseXOR(b[f"bits{k}"])) for k in range(4)), F.lit(0))
    longer = F.abs(a["size"] - b["size"])
    return (longer <= edits) & (differ <= 2 * edits - longer)


def _pairs_across(known: DataFrame, one_each: bool) -> DataFrame:
    """Plausible pairs ``a`` and ``b`` of lines with the same ``key`` that are in different components.

    With ``one_each`` every line gets a partner under each key, if it has one there, but few get
    more: that joins large groups of similar lines without pairing all their members.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(parts) for parts in zip(*([c.to_numpy() for c in batch.columns] for batch in batches))]
        if not columns:
            return
        order = np.lexsort((columns[3], columns[0]))
        group, line, component, size, *bits = (column[order] for column in columns)
        group = np.cumsum(np.r_[0, group[1:] != group[:-1]])
        left, step, alone = np.arange(len(line)), 0, np.ones(len(line), bool)
        while len(left):
            step += 1
            left = left[left + step < len(line)]
            right = left + step
            edits, longer = size[right] // WORDS_PER_EDIT, size[right] - size[left]
            near = (group[left] == group[right]) & (longer <= edits)  # if not, lines further on are no nearer
            left, right, most = left[near], right[near], (2 * edits - longer)[near]
            differ = sum((np.bitwise_count((b[left] ^ b[right]).view(np.uint64)).astype(np.int32) for b in bits), np.zeros(len(left), np.int32))
            found = (differ <= most) & (component[left] != component[right])
            if one_each:
                found &= alone[left] | alone[right]
                alone[left[found]] = alone[right[found]] = False
            if found.any():
                yield pa.RecordBatch.from_arrays([pa.array(line[left[found]]), pa.array(line[right[found]])], ["a", "b"])
            if one_each and step & (step - 1) == 0:  # now and then, leave groups where all have a partner
                unfinished = np.zeros(group[-1] + 1, bool)
                unfinished[group[alone]] = True
                left = left[unfinished[group[left]]]

    counts = known.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                                      F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    met = (known.join(counts, "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    rows = met.select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("group"), "id", "component", "traits.*")
    return rows.repartition("group").mapInArrow(compare, "a bigint, b bigint")


def edit_distance(a: list[str], b: list[str]) -> int:
    """Fewest words to insert, delete or replace; a column of the table at a time, as bits of two numbers."""
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[same:], b[same:]
    same = next((k for k, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[: len(a) - same], b[: len(b) - same]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every, last, distance = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    up, down = every, 0  # where the table rises or falls by one from row to row
    for word in b:
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        rises, falls = down | ~(across | up) & every, up & across
        distance += bool(rises & last) - bool(falls & last)
        rises, falls = (rises << 1 | 1) & every, falls << 1 & every
        up, down = falls | ~(same | down | rises) & every, rises & (same | down)
    return distance


def _normal_lines(texts: DataFrame) -> DataFrame:
    """The ``line`` and normalised ``text`` of all lines that ``wanted`` lists by ``pos`` and ``line`` beside their document.

    Where rows share an id, a line was looked up in all of them; only those count whose text is the line's.
    """
    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for wanted, texts in _in_parts(batches):
                lines, found = [], []
                for places, text in zip(wanted.to_pylist(), texts):
                    of_text = text.split("\n")
                    places = [place for place in places if place["pos"] < len(of_text)]
                    lines += [place["line"] for place in places]
                    found += [normalized(of_text[place["pos"]]) for place in places]
                if lines:
                    own = np.array(lines) == line_hashes(*_hashed(found))
                    yield pa.RecordBatch.from_arrays([pa.array(lines), pa.array(found, pa.string())], ["line", "text"]).filter(pa.array(own))

    return texts.select("wanted", "text").mapInArrow(normalize, "line bigint, text string").dropDuplicates(["line"])


def _similar_lines(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs whose normalised ``texts`` have an edit distance of at most a fifth of the words of the longer one."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = zip(*([t.as_py().split() for t in column] for column in batch.columns[2:]))
            near = [WORDS_PER_EDIT * edit_distance(x, y) <= max(len(x), len(y)) for x, y in words]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    left, right = (texts.select(F.col("line").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    both = spread(pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b"))
    return both.mapInArrow(compare, "a bigint, b bigint")


def _groups(direct: DataFrame, popular: DataFrame, read_texts: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``component`` of every line ``id`` that is similar to another.

    Lines meet in the pairs ``direct`` or have a ``key`` of ``popular`` in common. If two of them both
    resemble a third, they need not be compared. So every line is first compared with few others, and
    with all plausible ones only if they are still in different components after that.
    ``read_texts`` returns the normalised texts of all lines in some pairs.
    """
    pairs = saved(direct.union(_pairs_across(popular.withColumn("component", F.col("id")), one_each=True)).distinct())
    # Every line with a plausible partner has one here already, so later pairs are of the same lines.
    texts = saved(read_texts(pairs))
    components = connected_components(saved(_similar_lines(texts, pairs)))
    popular = saved(popular.join(texts.select(F.col("line").alias("id")), "id", "left_semi"))
    for one_each in (True, False):
        known = saved(popular.join(components, "id", "left").withColumn("component", F.coalesce("component", "id")))
        components = merged_components(components, _similar_lines(texts, _pairs_across(known, one_each).distinct()))
    return components


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines that repeat an earlier one: ``id_col``, ``n_lines`` and ``repeated`` (line numbers from 0).

    One row per document with a line that has a word; ``repeated`` may be empty. Earlier means a
    smaller id, or the same id and a smaller number; a null id comes before all others. Lines
    without a word never repeat. Null texts have no lines. Rows that repeat an id, or have none,
    count as one document: a line number is listed if the line of either row repeats an earlier one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())

    def read_texts(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct()
        places = (distinct.join(wanted, "line").groupBy(F.col("first.id").alias("at"))
                  .agg(F.collect_list(F.struct("first.pos", "line")).alias("wanted")))
        return _normal_lines(rows.join(places, F.col("id").eqNullSafe(F.col("at"))))

    with scratch(docs.sparkSession):
        with briefly_saved(_read_lines(rows)) as read:
            of_lines = read.where("line is not null")
            lines = saved(of_lines.select("id", "pos", "line"), stays=True)
            traits = F.struct("size", *(f"bits{k}" for k in range(4)))
            distinct = saved(of_lines.groupBy("line").agg(F.min(F.struct("id", "pos")).alias("first"), F.count("*").alias("n"),
                                                          F.first(traits).alias("traits")))
            met = reduce(DataFrame.union, [saved(_meetings(read.where(F.col("part") % PASSES == k))) for k in range(PASSES)])
        of_a, of_b = (distinct.select(F.col("line").alias(k), F.col("traits").alias(f"traits_{k}")) for k in "ab")
        direct = (met.where("b is not null").select("a", "b").distinct().join(of_a, "a").join(of_b, "b")
                  .where(_plausible(F.col("traits_a"), F.col("traits_b"))).select("a", "b"))
        popular = saved(met.where("b is null").join(of_a, "a").select("key", F.col("a").alias("id"), F.col("traits_a").alias("traits")))
        groups = _groups(direct, popular, read_texts)
        grouped = saved(distinct.join(groups, distinct["line"] == groups["id"], "left")
                        .select("line", "first", "n", F.coalesce("component", "line").alias("group"), F.col("component").isNotNull().alias("fuzzy")))
        firsts = grouped.where("fuzzy").groupBy("group").agg(F.min("first").alias("stays"))
        repeats = saved(grouped.where("n > 1 or fuzzy").join(firsts, "group", "left").select("line", F.coalesce("stays", "first").alias("stays")), stays=True)
    gone = lines.join(repeats, "line").where(F.struct("id", "pos") != F.col("stays")).select("id", "pos")
    return (lines.select("id", "line", F.lit(None).cast("int").alias("pos")).union(gone.select("id", F.lit(None).cast("bigint"), "pos"))
            .groupBy("id").agg(F.count("line").alias("n_lines"), F.sort_array(F.collect_set("pos")).alias("repeated"))
            .withColumnRenamed("id", id_col))


def remove_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the lines that `repeated_lines` lists; all their columns and rows stay."""
    gone = repeated.where(F.size("repeated") > 0).select(F.col(id_col).alias("at"), "repeated")
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("repeated", i)), "\n")
    return (whole.join(gone, F.col("id").eqNullSafe(F.col("at")), "left")
            .withColumn("doc", F.when(F.col("repeated").isNull(), F.col("doc")).otherwise(F.col("doc").withField(text_col, left)))
            .select("doc.*"))
