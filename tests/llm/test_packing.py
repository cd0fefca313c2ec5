import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidecast.llm import packing


def one_by_one(lengths, limit):
    """Number of sequences that best-fit decreasing opens when it places single pieces."""
    room = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in room if r >= length]
        if fitting:
            room.remove(min(fitting))
            room.append(min(fitting) - length)
        else:
            room.append(limit - length)
    return sorted(room)


@pytest.mark.parametrize("seed", range(30))
def test_plan_equals_placing_single_pieces(seed):
    dice = random.Random(seed)
    limit = dice.choice([1, 7, 50, 64])
    counts = {dice.randint(1, limit): dice.choice([1, 2, 9, 40]) for _ in range(dice.randint(0, 12))}
    filled = defaultdict(set)
    steps = packing.best_fit(counts, limit)
    for length, n in counts.items():
        for index in range(n):
            step = max(s for s in steps if s.length == length and s.index <= index)
            more, within = divmod(index - step.index, step.each)
            place = range(step.offset + within * length, step.offset + (within + 1) * length)
            assert not filled[step.sequence + more] & set(place)
            filled[step.sequence + more] |= set(place)
    assert all(places == set(range(len(places))) for places in filled.values())
    assert sorted(limit - len(p) for p in filled.values()) == one_by_one([k for k, n in counts.items() for _ in range(n)], limit)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_ids_of_whole_texts(spark, tokenizer_path):
    texts = [None, "", " ", "\n\n", "One  text, twice", "One  text, twice", "Ünïcode é 你好 \t x\x00y", "a<|endoftext|>b <|endoftext|>",
             "word " * 300, "x" * 500, "é ́a"]
    docs = spark.createDataFrame([(i % 9, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    placed = packing.place_pieces(packing.cut_texts(docs, tokenizer_path, limit=50), limit=50)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = sorted((i % 9, start // 50, start, ids[start:start + 50]) for i, t in enumerate(texts)
                      for ids in [tokenizer.encode(t or "", add_special_tokens=False).ids + [1]] for start in range(0, len(ids), 50))
    rows = placed.collect()
    assert sorted((r.doc_id, r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == expected
    assert all(r.length == len(r.ids) // 4 for r in rows)
    sequences = {r.sequence_id: r.ids for r in packing.join_sequences(placed).collect()}
    assert sum(map(len, sequences.values())) == sum(len(r.ids) for r in rows)
    assert all(sequences[r.sequence_id][4 * r.offset:][:len(r.ids)] == r.ids for r in rows)
    assert len(sequences) == len(one_by_one([r.length for r in rows], 50))


def test_many_equal_lengths_over_many_tasks(spark):
    pieces = spark.range(5000, numPartitions=13).select(
        "id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 20 + 1).alias("length"), F.lit("old").alias("offset"))
    rows = packing.place_pieces(pieces, limit=20).collect()
    assert len({r.id for r in rows}) == 5000
    taken = {(r.sequence_id, r.offset + k) for r in rows for k in range(r.length)}
    assert len(taken) == sum(r.length for r in rows)
    ends = defaultdict(int)
    for sequence, place in taken:
        ends[sequence] = max(ends[sequence], place + 1)
    assert sum(ends.values()) == len(taken) and max(ends.values()) <= 20
    assert len(ends) == len(one_by_one([r.length for r in rows], 20))


def test_no_documents(spark, tokenizer_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.place_pieces(packing.cut_texts(docs, tokenizer_path)).count() == 0
