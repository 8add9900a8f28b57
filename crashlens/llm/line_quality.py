r"""Line-first document cleaning.

Rules judge each line on its own: its punctuation (symbols strewn among the words, or a
long line without any end of a sentence), whether it is navigation (items between
separators) and whether it is boilerplate (licence, copyright, cookie and log-in lines).
Failing lines are removed, and a document that loses too much of its text that way is
rejected, as is one that is very short or repeats itself. Everything is a built-in
expression over one row, so the operator needs no shuffle.

Odd rows: a null text counts as empty; an empty or blank text has no words and is
rejected; a document without failing lines keeps its text unchanged, repeated rows are
judged alike, and other columns pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import NOT_SPACES, SPACES, free_name, let, words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_LOST_SHARE = 0.5
MAX_MARKS_PER_WORD = 0.5
UNENDED_WORDS = 12

SYMBOLS = "#*$%&|<>"
# Marks that prose uses sparingly; a line with one for every other word is not prose.
_NO_MARKS = r"[^#*$%&<>!?=~^_+@{}\[\]\\/|»·]+"
_NO_SEPARATORS = r"[^|»·]+"
_SENTENCE_END = r"[.!?…:;。！？؟।]"
_BOILERPLATE = (
    r"(?i)\b(all rights reserved|(licen[sc]ed|released) under|creative commons|terms of (use|service)"
    r"|privacy policy|cookie policy|(uses?|accept) cookies|enable javascript|subscribe to our"
    r"|sign (in|up) (to|for)|log ?in to|skip to (main )?content|copyright (©|\(c\)|\d{4}))")


def line_fails(line: Column) -> Column:
    """Whether a line fails a punctuation, navigation or boilerplate rule; blank lines pass."""
    n_words = F.size(words(line))

    def marked(marks: Column) -> Column:
        """Judges a line by its marks and separators, which most lines lack."""
        separators = F.length(F.regexp_replace(marks, _NO_SEPARATORS, ""))
        navigation = (separators >= 1) & (separators * 5 >= n_words)
        return (marks != "") & (navigation | (F.length(marks) - separators > n_words * MAX_MARKS_PER_WORD))

    return (let(F.regexp_replace(line, _NO_MARKS, ""), marked)
            | (~line.rlike(_SENTENCE_END) & (n_words >= UNENDED_WORDS)) | line.rlike(_BOILERPLATE))


def repeated_words(words_of_text: Column, width: int = WINDOW) -> Column:
    """How many words lie in a ``width``-word window that occurs twice or more in the text.

    Windows are compared by 64-bit hashes. Most texts repeat no window, which one set of
    the hashes shows; only the others are sorted to find where the repeats lie.
    """
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(placed, lambda s: F.sort_array(F.filter(F.transform(s, lambda p, i: F.when(
            F.coalesce(p["h"] == F.get(s, i - 1)["h"], F.lit(False))
            | F.coalesce(p["h"] == F.get(s, i + 1)["h"], F.lit(False)), p["i"])), F.isnotnull)))
        spans = let(starts, lambda a: F.transform(a, lambda start, i: F.least(
            F.lit(width), F.coalesce(F.get(a, i + 1) - start, F.lit(width)))))
        return F.aggregate(spans, F.lit(0).cast("long"), lambda total, n: total + n)

    def counted(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            covered(windows))

    def windows_of(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - width),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    hashes = F.transform(words_of_text, lambda w: F.xxhash64(w))
    return F.when(F.size(words_of_text) < width, F.lit(0).cast("long")).otherwise(
        let(hashes, lambda h: let(windows_of(h), counted)))


def _repeated_lines(lines: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    return let(F.filter(lines, lambda line: line.rlike(NOT_SPACES)),
               lambda full: (F.size(full) - F.size(F.array_distinct(full))).cast("long"))


def judge(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into`` (replaced if present) holding the verdict:

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``lost_share`` (of the characters in words, how many lay in removed
    lines), ``clean_text`` and ``kept``.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    measured = free_name(docs, "measured")

    def word_chars(value: Column) -> Column:
        return F.length(F.regexp_replace(value, SPACES, "")).cast("long")

    facts = let(words(raw), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    lines = let(F.split(raw, "\n"), lambda all_lines: F.struct(
        _repeated_lines(all_lines).alias("n_dup_lines"),
        F.array_join(F.filter(all_lines, lambda line: ~line_fails(line)), "\n").alias("clean_text")))
    out = docs.withColumn(measured, let(F.struct(facts.alias("f"), lines.alias("l")), lambda m: F.struct(
        m["f"]["n_words"].alias("n_words"), word_chars(raw).alias("word_chars"),
        F.length(F.regexp_replace(raw, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        m["l"]["n_dup_lines"].alias("n_dup_lines"), m["f"]["n_repeat_words"].alias("n_repeat_words"),
        m["l"]["clean_text"].alias("clean_text"))))
    verdict = let(F.col(measured), lambda m: let(F.struct(
        ((m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEAT_PERCENT)).alias("failed"),
        F.when(F.length(m["clean_text"]) == F.length(raw), F.lit(0.0)).otherwise(
            1 - word_chars(m["clean_text"]) / F.greatest(m["word_chars"], F.lit(1))).alias("lost")),
        lambda v: F.struct(
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            v["failed"].alias("base_failed"), v["lost"].alias("lost_share"), m["clean_text"].alias("clean_text"),
            (~v["failed"] & (v["lost"] <= MAX_LOST_SHARE)).alias("kept"))))
    return out.withColumn(into, verdict).drop(measured)


def keep_clean(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """The documents that pass, with failing lines removed from ``text`` and ``n_chars``
    (where there is such a column) set to the new length; all columns stay."""
    verdict = free_name(docs, "quality")
    # A filter on the verdict would compute it twice, for the filter and for the text.
    passed = F.filter(F.array(F.col(verdict)), lambda v: v["kept"])
    kept = judge(docs, text, verdict).withColumn(verdict, F.explode(passed))
    kept = kept.withColumn(text, F.col(verdict)["clean_text"])
    if n_chars in docs.columns:
        kept = kept.withColumn(n_chars, F.length(text).cast(docs.schema[n_chars].dataType))
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])
