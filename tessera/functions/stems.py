"""English word stems by the Porter2 rules, as column expressions.

The rules are a cascade: each step looks for the longest of its suffixes and cuts or replaces it if
enough of the word is left. A regular expression finds the longest suffix by itself, because the
search takes the leftmost match that reaches the end of the word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words with a stem of their own.
IRREGULAR = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie", "idly": "idl", "gently": "gentl",
    "ugly": "ugli", "early": "earli", "only": "onli", "singly": "singl", "sky": "sky", "news": "news", "howe": "howe",
    "atlas": "atlas", "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words that stay as they are once a plural ending is gone.
COMPLETE = ["inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"]

VOWEL, OTHER = "[aeiouy]", "[^aeiouy]"
# The part of a word before its first region: up to the first consonant after a vowel.
BEFORE_REGION = f"(?s)^(?:gener|commun|arsen|.*?{VOWEL}{OTHER})"
SHORT_SYLLABLE = rf"(?:^{VOWEL}{OTHER}|{OTHER}{VOWEL}[^aeiouywxY])\z"

# Suffixes and what takes their place, where the suffix lies in the first region.
DERIVED = {
    "tional": "tion", "enci": "ence", "anci": "ance", "abli": "able", "entli": "ent", "izer": "ize", "ization": "ize",
    "ational": "ate", "ation": "ate", "ator": "ate", "alism": "al", "aliti": "al", "alli": "al", "fulness": "ful",
    "ousli": "ous", "ousness": "ous", "iveness": "ive", "iviti": "ive", "biliti": "ble", "bli": "ble",
    "(?<=l)ogi": "og", "fulli": "ful", "lessli": "less", "(?<=[cdeghkmnrt])li": "",
}
ADJECTIVES = {"tional": "tion", "ational": "ate", "alize": "al", "icate": "ic", "iciti": "ic", "ical": "ic",
              "ful": "", "ness": "", "ative": ""}
# Suffixes that are cut where they lie in the second region.
ENDINGS = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ism", "ate", "iti", "ous",
           "ive", "ize", "(?<=[st])ion"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _without_last(text: Column, count: int) -> Column:
    return F.left(text, F.length(text) - count)


def _change_suffix(stem: Column, suffixes: list[str], change: Callable[[Column, Column], Column]) -> Column:
    """``change(suffix, rest)`` for the longest of the suffixes that the stem ends in; the stem itself if there is none."""
    return _let(F.regexp_extract(stem, rf"(?:{'|'.join(suffixes)})\z", 0), lambda suffix: F.when(suffix == "", stem).otherwise(
        _let(F.left(stem, F.length(stem) - F.length(suffix)), lambda rest: change(suffix, rest))))


def _replacement(suffix: Column, replacements: dict[str, str]) -> Column:
    """What takes the place of ``suffix``; conditions on the letter before a suffix are no part of it."""
    pairs = [F.lit(part) for old, new in replacements.items() for part in (old.rpartition(")")[2], new)]
    return F.create_map(*pairs)[suffix]


def _region(word: Column, start: str) -> Column:
    """Where the region behind ``start`` begins; the word's end if there is none."""
    return _let(F.length(F.regexp_extract(word, start, 0)), lambda at: F.when(at > 0, at).otherwise(F.length(word)))


def _cut_plural(stem: Column) -> Column:
    return (F.when(stem.rlike(r"sses\z"), _without_last(stem, 2))
            .when(stem.rlike(r"(?s)..ie[ds]\z"), _without_last(stem, 2))
            .when(stem.rlike(r"ie[ds]\z"), _without_last(stem, 1))
            .when(stem.rlike(rf"(?s){VOWEL}.*[^us]s\z"), _without_last(stem, 1))
            .otherwise(stem))


def _cut_verb_ending(stem: Column, region_1: Column) -> Column:
    def repaired(rest: Column) -> Column:
        return (F.when(rest.rlike(r"(?:at|bl|iz)\z"), F.concat(rest, F.lit("e")))
                .when(rest.rlike(r"(?:bb|dd|ff|gg|mm|nn|pp|rr|tt)\z"), _without_last(rest, 1))
                .when((F.length(rest) <= region_1) & rest.rlike(SHORT_SYLLABLE), F.concat(rest, F.lit("e")))
                .otherwise(rest))

    return _change_suffix(stem, ["eed", "eedly", "ed", "edly", "ing", "ingly"], lambda suffix, rest: (
        F.when(suffix.startswith("eed"), F.when(F.length(rest) >= region_1, F.concat(rest, F.lit("ee"))).otherwise(stem))
        .when(rest.rlike(VOWEL), repaired(rest)).otherwise(stem)))


def _cut_derivation(singular: Column, region_1: Column, region_2: Column) -> Column:
    """The steps after the plural, each on the result of the one before."""
    def in_1(rest: Column) -> Column:
        return F.length(rest) >= region_1

    def in_2(rest: Column) -> Column:
        return F.length(rest) >= region_2

    steps = [
        lambda stem: _cut_verb_ending(stem, region_1),
        lambda stem: F.when(stem.rlike(rf"(?s).{OTHER}[yY]\z"), F.concat(_without_last(stem, 1), F.lit("i"))).otherwise(stem),
        lambda stem: _change_suffix(stem, list(DERIVED), lambda suffix, rest: F.when(
            in_1(rest), F.concat(rest, _replacement(suffix, DERIVED))).otherwise(stem)),
        lambda stem: _change_suffix(stem, list(ADJECTIVES), lambda suffix, rest: F.when(
            in_1(rest) & ((suffix != "ative") | in_2(rest)), F.concat(rest, _replacement(suffix, ADJECTIVES))).otherwise(stem)),
        lambda stem: _change_suffix(stem, ENDINGS, lambda suffix, rest: F.when(in_2(rest), rest).otherwise(stem)),
        lambda stem: _change_suffix(stem, ["e", "(?<=l)l"], lambda suffix, rest: F.when(
            in_2(rest) | ((suffix == "e") & in_1(rest) & ~rest.rlike(SHORT_SYLLABLE)), rest).otherwise(stem)),
    ]
    stem = singular
    for step in steps:
        stem = _let(stem, step)
    return stem


def english_stem(word: Column) -> Column:
    """The Porter2 stem of a lower-cased word without apostrophes.

    Only a, e, i, o, u and y are vowels; every other character counts as a consonant. Words of one
    or two characters stay as they are, and null stays null.
    """
    def regular(marked: Column) -> Column:
        return _let(_region(marked, BEFORE_REGION), lambda region_1: _let(
            region_1 + _region(F.substring(marked, region_1 + 1, F.length(marked)), f"(?s)^.*?{VOWEL}{OTHER}"),
            lambda region_2: _let(_cut_plural(marked), lambda singular: F.when(singular.isin(COMPLETE), singular).otherwise(
                _cut_derivation(singular, region_1, region_2)))))

    irregular = F.create_map(*[F.lit(part) for pair in IRREGULAR.items() for part in pair])
    # A y that serves as a consonant is written Y until the end.
    marked = F.regexp_replace(F.regexp_replace(word, "^y", "Y"), f"({VOWEL})y", "$1Y")
    return F.when(F.length(word) < 3, word).otherwise(F.coalesce(irregular[word], F.translate(_let(marked, regular), "Y", "y")))
