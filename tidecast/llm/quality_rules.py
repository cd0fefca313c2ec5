"""Rule-based cleaning of documents, line by line.

Web text mixes prose with menus, notices and noise, mostly in lines of their own. So rules
look at lines first: a line goes if its punctuation is not that of prose, if it is a menu, or
if it is a legal or technical notice. A document goes if it loses too much that way, or if
its words as a whole are too few or repeat too much. Everything is computed within the row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Phrases of notices that sites put around their text.
NOTICES = ("all rights reserved", "licensed under", "public license", "terms of use", "terms of service",
           "privacy policy", "cookie policy", "accept cookies", "enable javascript", "lorem ipsum", "click here")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, BLANKS), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more."""
    hashed = lambda w: F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
                                   lambda x, i: F.xxhash64(x, w[i + 1], w[i + 2]))

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(by_hash, lambda s: F.filter(
            s, lambda x, k: F.get(s, k + 1)["h"].eqNullSafe(x["h"]) | F.get(s, k - 1)["h"].eqNullSafe(x["h"])))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        # Each window adds three words, or fewer if the next one starts before its end.
        added = _let(starts, lambda s: F.transform(s, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - i, F.lit(3)))))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    return _let(_let(words, hashed), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def line_fails(line: Column) -> Column:
    """Whether a line is noise, a menu or a notice rather than prose."""
    n_words = F.size(F.split(line, " "))
    marks = F.char_length(F.regexp_replace(line, r"[^!?#*$%&|<>~^=_»•·{}]+", ""))
    unpunctuated = (n_words >= 40) & ~line.rlike(r"[.!?;:。！？؟।]")
    notice = (n_words <= 40) & line.rlike("(?i)" + "|".join(NOTICES))
    return (marks * 4 >= F.greatest(n_words, F.lit(8))) | unpunctuated | notice


def judge_documents(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, min_left: float = 0.5,
                    text_col: str = "text") -> DataFrame:
    """Adds counts, the cleaned text and the verdict to every document.

    New columns, which replace input columns of the same name: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words``, ``base_failed`` (fewer than ``min_words`` words, or more than the share
    ``max_repeated`` in repeated windows), ``clean_text`` (without the lines that fail),
    ``left_share`` (of the characters in lines with a word) and ``kept``: not failed, and at
    least ``min_left`` of the text is left. A null text has no words and is not kept; its
    ``clean_text`` is null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    length = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda n, x: n + F.char_length(x))

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n"), length(w).alias("chars"), repeated_words(w).cast("long").alias("repeated"))

    def of_lines(every: Column) -> Column:
        full = F.filter(every, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        left = F.filter(every, lambda x: ~line_fails(x))
        return _let(full, lambda f: _let(left, lambda k: F.struct(
            (F.size(f) - F.size(F.array_distinct(f))).cast("long").alias("repeated"), F.array_join(k, "\n").alias("text"),
            (length(F.filter(k, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))) / F.greatest(length(f), F.lit(1))).alias("share"))))

    facts = docs.withColumns({"_words": _let(words_of(text), of_words), "_lines": _let(F.split(text, "\n"), of_lines)})
    found = facts.withColumns({
        "n_words": F.col("_words.n"), "word_chars": F.col("_words.chars"),
        "n_symbols": F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": F.col("_lines.repeated"), "n_repeat_words": F.col("_words.repeated"),
        "base_failed": (F.col("_words.n") < min_words) | (F.col("_words.repeated") > max_repeated * F.col("_words.n")),
        "clean_text": F.when(F.col(text_col).isNotNull(), F.col("_lines.text")), "left_share": F.col("_lines.share")})
    return found.withColumn("kept", ~F.col("base_failed") & (F.col("left_share") >= min_left)).drop("_words", "_lines")
