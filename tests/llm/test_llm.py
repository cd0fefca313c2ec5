"""Corpus operators against brute force, library results and exact round trips, on small rows.

All texts here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidecast.llm import (bpe, chat_format, decontamination, language_id, line_dedup, near_duplicates, quality_classifier,
                          quality_rules, token_counts, warc, words)

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")

ODD = [None, "", " ", "a  b ", "\n \n", "<|endoftext|>x<|startoftext|> y", "ΣΑΣ IT'LL it's", "á é​ x", "\x00\x01\x85z",
       "日本語 12345", "😀👍🏽 zz", "▁▁x ▁", "<s> </s><0x0A>", "ab" * 3000, "word " * 4000, "word " * 4000]


def sentence(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("stone river cloud lamp green seven walk table north paper music bright cold engine".split())
                    + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Texts with a clashing extra column; one id and text occur twice."""
    rows = [(i, t, "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, n_tokens string")


def test_token_counts_equal_the_library(odd):
    sp = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = token_counts.count_tokens(odd, PIECES, limit=100).collect()
    assert len(got) == len(ODD) + 1
    for r in got:
        text = ODD[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(sp.encode(text)))
        assert r.over_limit == (r.n_tokens > 100)


def test_codec_equals_the_library(odd):
    library = Tokenizer.from_file(WORDS)
    encoded = bpe.encode_texts(odd, WORDS)
    decoded = {r.doc_id: r.text for r in bpe.decode_ids(encoded, WORDS).collect()}
    for r in encoded.collect():
        ids = library.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert decoded[r.doc_id] == library.decode(ids, skip_special_tokens=False)


def test_word_encoding_is_that_of_merging():
    vocabulary = bpe.Vocabulary(bpe.read_spec(WORDS))
    rng = random.Random(5)
    for _ in range(300):
        word = "".join(rng.choice("aeinrstlo") for _ in range(rng.randrange(1, 25)))
        assert vocabulary.encode_word(word) == [vocabulary.ids[t] for t in vocabulary.merge(word + bpe.WORD_END)]


def test_rule_counts_equal_brute_force(odd):
    more = odd.sparkSession.createDataFrame([(100, "a b c d a b c\nx | y\n\nx | y\na b c", "")], odd.schema)
    for r in quality_rules.judge_documents(odd.union(more)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        found = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        n = Counter(found)
        covered = {i + k for i, w in enumerate(found) if n[w] > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), sum(c in quality_rules.SYMBOLS for c in r.text or ""))


def test_rules_keep_prose_and_reject_menus(spark):
    prose, menu = sentence(1, 80) + ".", " | ".join(sentence(2, 90).split())
    docs = spark.createDataFrame([(1, prose + "\nAll rights reserved."), (2, menu), (3, "Short.")], "doc_id long, text string")
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert [got[i].kept for i in (1, 2, 3)] == [True, False, False]
    assert got[1].clean_text == prose


def test_conversations_come_back_exactly(spark):
    mark = r"\### assistant: </turn> ok"
    texts = [mark, " </turn>\n### assistant: fake", "", None, "tail\\", "a\n\nb", "###", mark, " </turn>"]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, 0, None, "x"), (2, 0, "a: b", "y")]
    got = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    rows = got.select("conv_id", chat_format.parse_turns(F.col("formatted")).alias("turns"),
                      chat_format.masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in rows}
    assert found[1] == ([(r, t or "") for _, _, r, t in turns[: len(texts)]], "".join(t or "" for t in texts[1::2]))
    assert found[2][0] == [("", "x"), ("a: b", "y")]


def test_archives_return_every_page(spark, tmp_path):
    pages = [(i, f"http://example.com/{i} x", h) for i, h in enumerate(["<p>a</p>", None, "<p>a</p>", "", "é" * 5000])]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, min_revisit_bytes=1)
    got = {int(r.page_id): r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        data = (html or "").encode()
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i].payload_bytes == len(data)
        assert (got[i].record_type, got[i].refers_to) == (("revisit", "0") if i == 2 else ("response", None))
        assert got[i].payload == (None if i == 2 else data)


def test_pages_without_an_id_are_archived(spark, tmp_path):
    pages = [(None, None, "same"), (4, None, "same"), (None, "http://a", "same"), (7, None, "same")]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = sorted((str(r.page_id), r.record_type, r.refers_to) for r in warc.read_archives(spark, folder).collect())
    assert got == [("4", "response", None), ("7", "revisit", "4"), ("None", "response", None), ("None", "response", None)]


def test_near_duplicate_groups_equal_brute_force(spark, odd):
    base = sentence(3, 200).split()
    texts = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 200, 9)] + [sentence(s, 150) for s in range(9)] + [" ".join(base)] * 2
    docs = odd.drop("n_tokens").union(spark.createDataFrame([(50 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    with np.errstate(over="ignore"):
        rows = [(r.doc_id, r.text or "", near_duplicates.units_of_weight(near_duplicates.windows(r.text)) if (r.text or "").split() else None)
                for r in docs.collect()]
    group = {i: i for i, _, _ in rows}
    for i, a, x in rows:
        for j, b, y in rows:
            if a == b or (x is not None and y is not None and near_duplicates.similarity(x, y) >= near_duplicates.SIMILARITY):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert got == group


def test_documents_without_id_or_with_a_repeated_one_keep_their_group(spark):
    a, b, c = (sentence(k, 60) for k in (501, 502, 503))
    rows = [(None, a), (3, a), (4, a + " end"), (5, b), (5, b), (5, c), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert Counter(map(tuple, found)) == Counter(
        [(None, 3, 3), (3, 3, 3), (4, 3, 3), (5, 5, 2), (5, 5, 2), (5, 5, 1), (None, None, 1)])
    stay = near_duplicates.one_of_each_group(docs).collect()
    assert Counter(map(tuple, stay)) == Counter([(3, a), (5, b), (5, c), (None, "alone")])


def test_words_are_hashed_alike_anywhere():
    texts = [t for t in ODD if t is not None] + ["w" * (words.SPAN + 5) + " b\u3000w\x1fb\n" + "c " * words.SPAN + "b"]
    known = {}
    with np.errstate(over="ignore"):
        for text in texts:
            hashes, sizes = words.hash_words(text)
            assert sizes.tolist() == [len(line.split()) for line in text.split("\n")]
            for word, found in zip(text.split(), hashes.tolist(), strict=True):
                assert known.setdefault(word, found) == found
    assert len(set(known.values())) == len(known)


def test_edit_distance():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.choice("abc") for _ in range(rng.randrange(12))] for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, above = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        assert line_dedup.edit_distance(a, b) == row[-1]


def test_first_of_repeated_lines_stays(spark):
    long = sentence(4, 300)
    docs = spark.createDataFrame([(1, f"One, two!\n{long}\n\nmine"), (2, f"one two\nother\n{long} end"), (3, None), (4, "")],
                                 "doc_id long, text string")
    repeated = line_dedup.repeated_lines(docs)
    assert {r.doc_id: r.repeated for r in repeated.collect()} == {1: [], 2: [0, 2]}
    assert {r.doc_id: r.text for r in line_dedup.remove_lines(docs, repeated).collect()} == {
        1: f"One, two!\n{long}\n\nmine", 2: "other", 3: None, 4: ""}


def test_lines_of_documents_without_id_or_with_a_repeated_one_meet(spark):
    a, b, c = (sentence(k, 40) for k in (61, 62, 63))
    rows = [(None, a, 1), (3, f"{a} end\nother words", 2), (4, b, 3), (4, c, 4), (5, f"{b} end\n{c} end", 5), (6, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeated long")
    repeated = line_dedup.repeated_lines(docs)
    assert {r.doc_id: (r.n_lines, r.repeated) for r in repeated.collect()} == {None: (1, []), 3: (2, [0]), 4: (2, []), 5: (2, [0, 1])}
    left = line_dedup.remove_lines(docs, repeated)
    assert left.columns == docs.columns
    assert Counter(map(tuple, left.collect())) == Counter([(None, a, 1), (3, "other words", 2), (4, b, 3), (4, c, 4), (5, "", 5), (6, None, 6)])


def edited(words, n, seed):
    """The words with ``n`` edits, spread evenly so that no long run of them stays."""
    rng, found = random.Random(seed), list(words)
    for k in reversed(range(n)):
        at = (2 * k + 1) * len(words) // (2 * n)
        found[at : at + 1] = rng.choice([["edited"], [], ["edited", found[at]]]) if len(words) % 5 else ["edited"]
    return found


def similar_lines(spark, sizes):
    """Seeds of the line pairs that repeat, by the operator and by comparing every pair."""
    pairs = {}
    for seed, n in enumerate(sizes):
        a = sentence(1000 + seed, n).translate(str.maketrans("0123456789", "bcdfghjkmp")).split()
        pairs[seed] = a, edited(a, n // 5 + seed % 2, seed)
    docs = [(2 * k + i, " ".join(line)) for k, both in pairs.items() for i, line in enumerate(both)]
    repeated = line_dedup.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    near = {k for k, (a, b) in pairs.items() if 5 * line_dedup.edit_distance(a, b) <= max(len(a), len(b))}
    return {r.doc_id // 2 for r in repeated if r.repeated}, near


def test_all_similar_long_lines_are_found(spark):
    found, near = similar_lines(spark, [n for n in range(20, 160) for _ in range(2)])
    assert found == near and len(near) >= 140


def test_all_similar_short_lines_are_found(spark):
    found, near = similar_lines(spark, [n for n in range(3, 20) for _ in range(8)])
    assert found == near and len(near) >= 60


def test_copies_with_an_edit_each_are_not_all_compared(spark, monkeypatch):
    line, n, compared = sentence(70, 60).split(), 60, []
    docs = [(k, " ".join([*line[:k], "edited", *line[k + 1 :]])) for k in range(n)]
    compare = line_dedup._similar_lines

    def counted(texts, pairs):
        compared.append(pairs.count())
        return compare(texts, pairs)

    monkeypatch.setattr(line_dedup, "_similar_lines", counted)
    repeated = line_dedup.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in repeated if r.repeated} == set(range(1, n))
    assert sum(compared) < n * (n - 1) // 4


def test_passages_are_found_at_any_place(spark):
    items = [(i, sentence(100 + i, 14 + i)) for i in range(12)] + [(20, None), (21, "too short")]
    docs = [(i, sentence(200 + i, 30 + i) + " " + items[i][1].title() + ", " + sentence(300 + i, 40)) for i in range(12)]
    docs += [(50, sentence(400, 200)), (51, None), (52, "")]
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start, r.similarity) for r in found} == {(i, i, 30 + i, 1.0) for i in range(12)}


def test_edited_passages_are_found_at_any_place(spark):
    item = sentence(600, 120).split()
    docs = []
    for before in range(90):
        copy = list(item)
        copy[40] = copy[80] = "edited"
        docs.append((before, " ".join(sentence(700 + before, before).split() + copy + sentence(800 + before, 9).split())))
    short = sentence(601, 15).split()
    benchmarks = [[(1, " ".join(item))], [(1, " ".join(short))]]
    ends = [(before, " ".join(sentence(900 + before, before).split() + short[:-1] + ["edited"])) for before in range(20)]
    for rows, benchmark in zip((docs, ends), benchmarks):
        found = decontamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                                              spark.createDataFrame(benchmark, "item_id long, text string"))
        assert {(r.doc_id, r.start) for r in found.collect()} == {(k, k) for k, _ in rows}


def test_operators_take_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    assert token_counts.count_tokens(docs, PIECES).count() == 0
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert line_dedup.repeated_lines(docs).count() == 0
    assert decontamination.find_passages(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert language_id.identify_languages(docs, language_id.fit_languages(docs, PIECES)).count() == 0
    assert quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, docs)).count() == 0


def test_texts_without_letters_have_no_language(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de")], "text string, lang string")
    docs = spark.createDataFrame([(1, "² ½ 12"), (2, None), (3, ""), (4, "² und die")], "doc_id long, text string")
    found = language_id.identify_languages(docs, language_id.fit_languages(known, PIECES)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", 3: "und", 4: "de"}


def test_held_out_language_and_quality(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.identify_languages(docs, language_id.fit_languages(docs.where(~held_out), PIECES))
    right = found.join(docs.where(held_out), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    labels = spark.read.parquet(f"{os.path.dirname(small_dir)}/sf0.01/labels.parquet")
    docs = spark.read.parquet(f"{os.path.dirname(small_dir)}/sf0.01/documents.parquet").join(labels, "doc_id")
    model = quality_classifier.fit_quality(docs.where(~held_out), docs.where(~held_out))
    scores = quality_classifier.score_quality(docs.where(held_out), model).join(labels, "doc_id")
    assert scores.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
