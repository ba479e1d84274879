"""Phrases whose words stand together more often than chance would have it.

Frequent phrases are mined in the way of Toivonen: a sample proposes phrases, and a full pass counts
them together with their negative border (phrases that were not proposed, though their parts
were). The border is large and hardly any of it is frequent, so its phrases are counted by a hash
value and without their text. If some may be frequent, one more full pass counts these and all that
they may extend to. The counts are exact whatever the sample holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

# Upper-case ASCII letters become lower-case ones, marks that end a piece become full stops, tabs spaces.
READ = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
WORDS_AT_ONCE = 1 << 18


def _holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit that each key names is set."""
    at = keys & np.uint64(64 * len(bits) - 1)
    return bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) == 1


def _bits_of(phrases: DataFrame, size: int) -> np.ndarray:
    """``size`` bits, a power of two, with one set for the key of each phrase."""
    at = F.col("key").bitwiseAND(F.lit(size - 1).cast("long"))
    found = phrases.select(F.shiftright(at, 6).alias("place"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit")
                           ).groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _longer_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of phrases that go on with one more word."""
    mixed = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E37_79B9_7F4A_7C15) + words
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58_476D_1CE4_E5B9)


class _Block:
    """Texts as word numbers, with a full stop behind every piece."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {b".": 0}
        self.langs: dict[str, int] = {}
        self.words: list[np.ndarray] = [np.zeros(1, np.int64)]
        self.groups: list[np.ndarray] = [np.zeros(1, np.int64)]
        self.size = 0

    def add(self, lang: str, text: str) -> None:
        words = text.encode().translate(READ).replace(b".", b" . ").split()
        words.append(b".")
        numbers = self.numbers
        self.words.append(np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words)))
        self.groups.append(np.full(len(words), self.langs.setdefault(lang, len(self.langs))))
        self.size += len(words)

    def count(self, longest: int, asked: np.ndarray, before: np.ndarray | None) -> Iterator[pd.DataFrame]:
        """Counts of the phrases whose parts are ``asked`` for, except those that ``before`` asked for already.

        The parts of a phrase are the phrases without its first and without its last word. After an
        earlier pass, parts that it did not count are open too: they are counted now. The first pass
        gives phrases outside ``asked`` by their key alone, which spares the shuffle their text; the
        next pass counts those again that it is ``asked`` for. The row with no words counts all
        words of a language.
        """
        words, groups = np.concatenate(self.words), np.concatenate(self.groups)
        names, langs = np.array([word.decode() for word in self.numbers], object), np.array(list(self.langs), object)
        word_keys = pd.util.hash_array(names, categorize=False)
        previous, keys, old = groups, pd.util.hash_array(langs, categorize=False), np.zeros(len(langs), bool)
        at = np.flatnonzero(words)
        if before is None:
            yield pd.DataFrame({"lang": langs, "phrase": "", "n_words": 0, "key": 0,
                                "n": np.bincount(groups[at], minlength=len(langs))})
        for length in range(1, longest + 1):
            if length > 1:
                open_parts = np.append(_holds(asked, keys) | (~old if before is not None else False), False)
                at = np.flatnonzero(open_parts[previous[:-1]] & open_parts[previous[1:]])
            phrases, first, kind, counts = np.unique(previous[at] * len(names) + words[at + length - 1],
                                                     return_index=True, return_inverse=True, return_counts=True)
            first = at[first]
            if before is None or length == 1:
                old = np.full(len(phrases), before is not None)
            else:
                old = old & _holds(before, keys)
                old = old[previous[first]] & old[previous[first + 1]]
            keys = _longer_keys(keys[phrases // len(names)], word_keys[phrases % len(names)])
            previous = np.full(len(words), -1)
            previous[at] = kind
            known = _holds(asked, keys)
            if before is None:
                named = known | (length == longest)
                yield pd.DataFrame({"lang": None, "phrase": None, "n_words": length, "key": keys[~named].view(np.int64),
                                    "n": counts[~named]})
            else:
                named = ~old | (known & ~_holds(before, keys) & (length < longest))
            if named.any():
                text = names[words[first[named]]]
                for more in range(1, length):
                    text = text + " " + names[words[first[named] + more]]
                yield pd.DataFrame({"lang": langs[groups[first[named]]], "phrase": text, "n_words": length,
                                    "key": keys[named].view(np.int64), "n": counts[named]})


def _count(docs: DataFrame, longest: int, asked: np.ndarray, before: np.ndarray | None) -> DataFrame:
    def count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = _Block()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                block.add(lang, text)
                if block.size > WORDS_AT_ONCE:
                    yield from block.count(longest, asked, before)
                    block = _Block()
        if block.size:
            yield from block.count(longest, asked, before)

    counts = docs.mapInPandas(count_texts, "lang string, phrase string, n_words int, key long, n long")
    return counts.groupBy("lang", "phrase", "n_words", "key").agg(F.sum("n").alias("n"))


def _propose(sample: DataFrame, least: int, longest: int, size: int) -> np.ndarray:
    """The bits of phrases that occur ``least`` times in the sample, found one length after another."""
    bits = np.zeros(size // 64, np.uint64)
    for length in range(1, longest):
        counts = _count(sample, length, bits, None).where((F.col("n_words") == length) & (F.col("n") >= least))
        bits = bits | _bits_of(counts, size)
    return bits


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, sample: float = 0.1,
                     proposal_bits: int = 1 << 26) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times in the texts of one language.

    Returns ``lang``, ``phrase``, ``n_words`` and ``n``, with one more row of no words per language
    that counts all its words. Words are divided by spaces and tabs, and phrases do not reach
    across ``. , ; : ! ?`` or line ends; only A-Z are lower-cased. A null text has no words, a null
    lang is ``und``. Repeated rows count as often as they occur. The proposed phrases reach the
    tasks as ``proposal_bits`` bits, whatever their number; two phrases can share a bit, which
    adds counting work and changes no count.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.col("text").cast("string").alias("text")).where("text is not null")
    proposed = _propose(materialize(texts.sample(sample, seed=1)), max(2, int(0.8 * least * sample)), longest, proposal_bits)
    enough = (F.col("n") >= least) | (F.col("n_words") == 0)
    found = materialize(_count(texts, longest, proposed, None).where(enough))
    frequent = _bits_of(found.where(F.col("n_words").between(1, longest - 1)), proposal_bits)
    if (frequent & ~proposed).any():
        found = found.union(_count(texts, longest, frequent, proposed).where(enough))
    return found.where("phrase is not null").drop("key")


def _exact(number: str | Column) -> Column:
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, keep: int = 2000) -> DataFrame:
    """The ``keep`` phrases of each language that are most frequent for the frequency of their parts.

    A phrase of two or more words that occurs ``a`` times is cut into two parts, which occur ``l``
    and ``r`` times among the language's ``n`` words. It scores ``1000 a n / (l r)``, rounded down,
    at the cut with the lowest score (the first of equal ones). Phrases that never occur outside
    one longer phrase are left out. Returns ``lang``, ``rank`` (from 1; equal scores by ``a``, then
    by phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. An empty table gives no rows.
    """
    counts = materialize(frequent_phrases(docs, least, longest))
    totals = counts.where("n_words = 0").select("lang", F.col("n").alias("n"))
    parts = counts.where("n_words > 0").select("lang", "phrase", F.col("n").alias("part_n"))
    phrases = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"))

    inner = phrases.withColumn("inner", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', n_words - 1)"), F.expr("substring_index(phrase, ' ', 1 - n_words)"))))
    absorbed = inner.select("lang", F.col("inner").alias("phrase"), "a").distinct()

    cuts = (phrases.join(absorbed, ["lang", "phrase", "a"], "left_anti")
            .withColumn("cut", F.explode(F.expr("sequence(1, n_words - 1)")))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', cut - n_words)"))
            .join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
            .join(totals, "lang"))
    score = F.call_function("div", _exact("a") * _exact("n") * F.lit(1000).cast("decimal(4,0)"), _exact("l") * _exact("r"))
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))
    return (lowest.withColumn("rank", rank.cast("long")).where(F.col("rank") <= keep)
            .select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score"))
