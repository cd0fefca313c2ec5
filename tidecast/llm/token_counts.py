"""Token counts of whole texts under a SentencePiece BPE model.

Encoding every text only to count its tokens repeats the same merges over and over. Most
words of ordinary text are vocabulary entries, and whether an entry encodes as one token
is a property of the model alone. `whole_tokens` establishes that once for the vocabulary;
texts are then cut where no merge can cross, matching pieces count as one token each, and
only the others are merged.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from tidecast.llm.memo import Memo

SPACE = "▁"  # stands for a space inside the vocabulary
REMEMBERED = 600_000


def whole_tokens(model: bytes) -> frozenset[str]:
    """Vocabulary strings (a leading space, then no other) that encode alone as one token.

    Raises ValueError for a model whose texts can't be cut at spaces: one that rewrites its
    input, adds no space before a text, or has a piece that goes on after a space.
    """
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
        raise ValueError("a vocabulary piece continues past a space")
    probe = " ﬁ  Å "
    if sp.decode(sp.encode(probe)) != probe or not sp.encode("a", out_type=str)[0].startswith(SPACE):
        raise ValueError("the model normalizes its input or adds no leading space")
    words = [p[1:] for i, p in enumerate(pieces)
             if p.startswith(SPACE) and len(p) > 1 and not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
    return frozenset(" " + w.replace(SPACE, " ") for w, ids in zip(words, sp.encode(words)) if len(ids) == 1)


#: Spaces followed by what they precede: no merge crosses from other text into a space.
_chunks = re.compile(" *[^ ]+| +").findall


def text_counter(model: bytes, whole: frozenset[str]):
    """Function from a text to its number of tokens."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    # The model puts a space before whatever it encodes, so a chunk goes in without its first one.
    # That leaves nothing of a single space at the end of a text, which is a token too.
    n_tokens = Memo(lambda chunk: len(sp.encode(chunk[1:])), REMEMBERED, dict.fromkeys([*whole, " "], 1))
    count = n_tokens.__getitem__

    def tokens(text: str | None) -> int:
        return sum(map(count, _chunks(" " + text.replace(SPACE, " ")))) if text else 0

    return tokens


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of every text in bytes and tokens, and whether it exceeds ``limit`` tokens.

    Returns ``id_col``, ``n_bytes``, ``n_tokens``, ``over_limit``, one row per input row;
    other input columns are left out, whatever their names. A null text counts as empty.
    The model file is read by the caller's process and travels with the job.
    """
    with open(os.fspath(model_path), "rb") as f:
        model = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, whole_tokens(model)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = text_counter(*shared.value)
        for batch in batches:
            counts = [tokens(t.as_py()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("id"),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                        F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
