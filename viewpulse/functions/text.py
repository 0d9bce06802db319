"""Text normalisation for features and the corpus, as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's whitespace set (what str.split() and re's \s treat as whitespace),
# written as a regex character-class body that Java and RE2 both accept:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Everything cleaning deletes: all but a-z, 0-9, the pipe and whitespace.
CLEAN_DELETES = f"[^a-z0-9|{WS}]"

# A word of cleaned text: a maximal run of ASCII letters or digits.
WORD = "[a-z0-9]+"

# Separator of tag and topic lists at rest.
PIPE = "|"


def clean_text(c: Column) -> Column:
    """Null to '', lower-case, keep only a-z, 0-9, whitespace and pipes, then pipes to spaces.

    Nothing is trimmed or collapsed, so newlines and repeated spaces survive;
    accented and non-Latin letters are deleted, not transliterated.
    """
    lowered = F.lower(F.coalesce(c, F.lit("")))
    return F.translate(F.regexp_replace(lowered, CLEAN_DELETES, ""), PIPE, " ")


def title_length(cleaned: Column) -> Column:
    """Characters (code points) of a cleaned title, kept whitespace included."""
    return F.length(cleaned).cast("long")


def word_count(cleaned: Column) -> Column:
    """Words of a cleaned text; a two-word tag counts twice and '' counts 0."""
    return F.regexp_count(cleaned, F.lit(WORD)).cast("long")


def join_list(c: Column) -> Column:
    """Join a tag or topic list with pipes; a missing list gives ''."""
    return F.coalesce(F.array_join(c, PIPE), F.lit(""))


def corpus_line(clean_title: Column, clean_tags: Column) -> Column:
    """A corpus line: the cleaned title, one space, the cleaned tags."""
    return F.concat(clean_title, F.lit(" "), clean_tags)


def words(cleaned: Column) -> Column:
    """The words of a cleaned text as an array, in order."""
    return F.regexp_extract_all(cleaned, F.lit(f"({WORD})"), 1)
