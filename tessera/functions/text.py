"""Column expressions for splitting and measuring text.

All of them run inside the JVM (split, regexp, translate and higher-order array
functions), so per-book work stays in generated code with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words for the word counter: space, tab, CR, LF, form feed.
WORD_SEPARATORS = r"[ \t\r\n\f]+"
# A kept word: a lower-case ASCII letter, then letters, digits or apostrophes.
WORD_PATTERN = r"^[a-z][a-z0-9']*\z"
# Terms of the TF-IDF job: maximal runs of ASCII word characters.
TERM_SEPARATORS = r"[^A-Za-z0-9_]+"
# The 32 ASCII punctuation marks, deleted before plain tokenisation, plus U+FFFD.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
REPLACEMENT_CHAR = "\ufffd"
# Whitespace as Python's str.split() sees it (ASCII controls, NBSP and Unicode spaces).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")
WHITESPACE_CLASS = f"[{WHITESPACE}]"
# A sentence: a run of characters other than . ! ? and the run of marks after it.
SENTENCE_PATTERN = r"[^.!?]+[.!?]*"

# The 30 counted punctuation marks in profile column order, with their column names.
PUNCTUATION_MARKS: list[tuple[str, str]] = [
    ("!", "p_excl"), ("#", "p_hash"), ('"', "p_dquote"), ("%", "p_pct"), ("$", "p_dollar"),
    ("&", "p_amp"), (")", "p_rparen"), ("(", "p_lparen"), ("+", "p_plus"), ("*", "p_star"),
    ("-", "p_minus"), (",", "p_comma"), ("/", "p_slash"), (".", "p_period"), (";", "p_semicolon"),
    (":", "p_colon"), ("=", "p_equals"), ("<", "p_lt"), ("?", "p_question"), (">", "p_gt"),
    ("@", "p_at"), ("[", "p_lbracket"), ("]", "p_rbracket"), ("\\", "p_backslash"), ("_", "p_underscore"),
    ("^", "p_caret"), ("`", "p_backtick"), ("{", "p_lbrace"), ("}", "p_rbrace"), ("~", "p_tilde"),
]


def count_char(text: Column, ch: str) -> Column:
    """Occurrences of one character: the length lost by deleting it."""
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def word_tokens(text: Column) -> Column:
    """Lower-cased pieces between whitespace that fully match ``[a-z][a-z0-9']*``."""
    return F.filter(F.split(F.lower(text), WORD_SEPARATORS, -1), lambda w: w.rlike(WORD_PATTERN))


def terms(text: Column) -> Column:
    """Split on runs of non-word ASCII characters; case and empty edge terms are kept."""
    return F.split(text, TERM_SEPARATORS, -1)


def plain_tokens(text: Column) -> Column:
    """Delete ASCII punctuation and U+FFFD, then split on whitespace runs; no empty tokens.

    Every kind of whitespace becomes a space first, because runs of one character are found much
    faster than runs of a large class.
    """
    cleaned = F.translate(text, WHITESPACE + ASCII_PUNCTUATION + REPLACEMENT_CHAR, " " * len(WHITESPACE))
    return F.array_remove(F.split(cleaned, " +", -1), "")


def strip_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def sentences(text: Column) -> Column:
    """Sentences in text order: line breaks become spaces, pieces end at runs of . ! ?"""
    flat = F.translate(text, "\r\n", "  ")
    pieces = F.transform(F.regexp_extract_all(flat, F.lit(SENTENCE_PATTERN), 0), strip_whitespace)
    return F.filter(pieces, lambda s: F.length(s) > 0)


def lines(text: Column) -> Column:
    """Lines split at LF; a final LF starts no line and an empty text has none."""
    body = F.regexp_replace(text, r"\n\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
