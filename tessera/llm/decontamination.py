"""Benchmark decontamination: BM25 search of test items for every passage of the corpus.

The test items are few, the passages many, so the inverted index holds the items and every
passage is a query. The BM25 weights of an item are divided by the score that the item gives
itself; a passage that contains the whole item then scores 1, and one threshold serves items of
any length.

Retrieval follows block-max WAND. Items lie in blocks, and the index knows for every term its
highest weight in a block. Terms that together stay under part of the threshold cannot lift an
item alone and have no postings; their sum is added to each block as a constant. A block whose
upper bound for a passage stays below the threshold is skipped, all others are scored exactly,
so every item above the threshold is found. The bounds of all passages of a document are summed
at once instead of moving cursors through the postings passage by passage.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Items are cut into even pieces of at most this many words; a passage has twice as many and starts at every piece length.
PIECE_WORDS = 64
BLOCK_PIECES = 8
K1, B = 1.2, 0.75
#: Weight that terms without postings may have in a piece, as a share of the threshold.
UNLISTED_SHARE = 0.4
#: An index larger than this is divided, and each part is sent to the executors on its own.
INDEX_BYTES = 32 << 20
SEPARATORS = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256))
#: Characters of scripts without spaces between words: Thai and Lao, Burmese, Khmer, kana and Han.
UNSPACED = re.compile(
    "([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
#: Punctuation of these scripts.
WIDE_MARKS = re.compile("[\u3000-\u3004\u3008-\u3020\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation; in scripts without spaces each character is a word."""
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", WIDE_MARKS.sub(" ", text))
    return text.encode("utf-8", "surrogatepass").translate(SEPARATORS).split()


def sentences(text: str) -> list[list[bytes]]:
    """The words of each sentence or line that has any."""
    return [words for part in re.split(r"(?<=[.!?])\s+|(?<=[。！？])|[\r\n]+", text) if (words := plain_words(part))]


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The last sentence counts as the answer; a single sentence is cut in the middle."""
    parts = [words for sentence in re.split(r"(?<=[.!?])\s+|(?<=[。！？])", text) if (words := plain_words(sentence))]
    if len(parts) > 1:
        return [word for part in parts[:-1] for word in part], parts[-1]
    words = parts[0]
    return words[:len(words) // 2], words[len(words) // 2:]


def follows(word: bytes, part: list[bytes], passage: list[bytes]) -> bool:
    """Whether ``word`` stands directly after a copy of ``part`` in the passage.

    The copy may be edited at its end: after its last known pair of neighbours, up to twice as
    many words as are missing may come first.
    """
    if not part:
        return word in passage
    places: dict[tuple[bytes, bytes], list[int]] = {}
    for at, pair in enumerate(zip(passage, passage[1:])):
        places.setdefault(pair, []).append(at + 2)
    if (part[-1], word) in places:
        return True
    for missing, pair in enumerate(zip(part[-2::-1], part[:0:-1])):
        if pair in places:
            return any(word in passage[end:end + 2 * missing + 1] for end in places[pair])
    return False


def overlap(part: list[bytes], pairs: set[tuple[bytes, bytes]]) -> float:
    """Share of the words of ``part`` that stand beside the same neighbour in the passage."""
    if not part:
        return 1.0
    found = [pair in pairs for pair in zip(part, part[1:])]
    return sum(a or b for a, b in zip([False, *found], [*found, False])) / len(part)


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index of test items; ``terms`` numbers the terms that have postings."""
    items: list[tuple[int, list[bytes], list[bytes]]]
    pieces: list[tuple[int, dict[bytes, float]]]
    terms: dict[bytes, int]
    starts: np.ndarray
    blocks: np.ndarray
    highest: np.ndarray
    unlisted: np.ndarray
    threshold: float
    #: Items too short for a score, by their words.
    short: dict[tuple[bytes, ...], list[int]]

    def search(self, words: list[bytes]) -> dict[int, dict[int, float]]:
        """Items with passages at or above the threshold: item number to the start and score of each passage."""
        number = self.terms.get
        ids = np.fromiter((number(word, -1) for word in words), np.int64, len(words))
        at = np.flatnonzero(ids >= 0)
        ids = ids[at]
        lengths = self.starts[ids + 1] - self.starts[ids]
        postings = np.repeat(self.starts[ids] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        piece = np.repeat(at // PIECE_WORDS, lengths)
        keys = (piece + 1) * len(self.unlisted) + self.blocks[postings]
        keys, owner = np.unique(np.concatenate([keys, keys - len(self.unlisted)]), return_inverse=True)
        bounds = np.bincount(owner, np.tile(self.highest[postings], 2), len(keys)) + self.unlisted[
            keys % len(self.unlisted)]
        found: dict[int, dict[int, float]] = {}
        for key in keys[bounds >= self.threshold - 1e-9]:
            passage, block = key // len(self.unlisted) - 1, key % len(self.unlisted)
            start = int(max(0, passage)) * PIECE_WORDS
            terms = set(words[start:(passage + 2) * PIECE_WORDS])
            for item, weights in self.pieces[block * BLOCK_PIECES:(block + 1) * BLOCK_PIECES]:
                score = sum(weight for term, weight in weights.items() if term in terms)
                if score >= self.threshold:
                    passages = found.setdefault(item, {})
                    passages[start] = max(score, passages.get(start, 0.0))
        return found

    def short_leaks(self, text: str) -> list[dict]:
        """Short items that are exactly one or more whole sentences or lines of the text."""
        parts, longest, found = sentences(text), max(map(len, self.short)), set()
        for at in range(len(parts)):
            run: tuple[bytes, ...] = ()
            for part in parts[at:at + longest]:
                run += tuple(part)
                if len(run) > longest:
                    break
                found.update(self.short.get(run, ()))
        return [{"item_id": item, "score": 1.0, "question_overlap": 1.0, "answer_overlap": 1.0} for item in found]

    def leaks(self, text: str | None, question_share: float, answer_share: float) -> list[dict]:
        """The items whose question and answer stand together in the text, with score and overlaps.

        Each passage found is verified, best first, until one holds both: a text can quote a
        question alone and repeat it with its answer later.
        """
        words, verified = plain_words(text), self.short_leaks(text or "") if self.short else []
        for number, passages in self.search(words).items() if words and self.pieces else ():
            item, question, answer = self.items[number]
            reach = len(question) + len(answer)
            for start, score in sorted(passages.items(), key=lambda passage: (-passage[1], passage[0])):
                near = words[max(0, start - reach):start + 2 * PIECE_WORDS + reach]
                pairs = set(zip(near, near[1:]))
                asked, answered = overlap(question, pairs), overlap(answer, pairs)
                # A single word has no neighbour in its own part, so its place beside the other part counts.
                if len(answer) == 1:
                    answered = float(follows(answer[0], question, near))
                if len(question) == 1:
                    asked = float(follows(question[0], answer[::-1], near[::-1]))
                if asked >= question_share and answered >= answer_share:
                    verified.append({"item_id": item, "score": score, "question_overlap": asked,
                                     "answer_overlap": answered})
                    break
        return sorted(verified, key=lambda leak: leak["item_id"])


def build_index(items: list[tuple[int, str]], frequency: dict[bytes, int], total: int, mean_words: float,
                threshold: float, min_words: int) -> ItemIndex:
    """Index ``items``; ``frequency`` counts for each word the items of the whole benchmark that have it."""
    short: dict[tuple[bytes, ...], list[int]] = {}
    for item, text in items:
        if len(words := plain_words(text)) < min_words:
            short.setdefault(tuple(words), []).append(item)
    parts = [(item, *question_and_answer(text)) for item, text in items if len(plain_words(text)) >= min_words]
    pieces, unlisted, listed = [], [], {}
    for number, (_, question, answer) in enumerate(parts):
        words = question + answer
        needed = -(-len(words) // PIECE_WORDS)
        for at in range(needed):
            counts = Counter(words[at * len(words) // needed:(at + 1) * len(words) // needed])
            length = K1 * (1 - B + B * counts.total() / mean_words)
            weights = {word: math.log(1 + (total - frequency[word] + 0.5) / (frequency[word] + 0.5))
                       * count * (K1 + 1) / (count + length) for word, count in counts.items()}
            own = sum(weights.values())
            pieces.append((number, {word: weight / own for word, weight in weights.items()}))
    for at in range(0, len(pieces), BLOCK_PIECES):
        most = 0.0
        for _, weights in pieces[at:at + BLOCK_PIECES]:
            left = 0.0
            for word, weight in sorted(weights.items(), key=lambda pair: pair[1]):
                if left + weight < UNLISTED_SHARE * threshold:
                    left += weight
                else:
                    highest = listed.setdefault(word, {})
                    highest[at // BLOCK_PIECES] = max(weight, highest.get(at // BLOCK_PIECES, 0))
            most = max(most, left)
        unlisted.append(most)
    return ItemIndex(
        parts, pieces, {word: number for number, word in enumerate(listed)},
        np.cumsum([0, *map(len, listed.values())]),
        np.array([block for highest in listed.values() for block in highest], np.int64),
        np.array([weight for highest in listed.values() for weight in highest.values()], float),
        np.array(unlisted), threshold, short)


LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), *[
    T.StructField(name, T.DoubleType()) for name in ("score", "question_overlap", "answer_overlap")]]))


def _leak_column(text: Column, index: ItemIndex, question_share: float, answer_share: float) -> Column:
    @F.pandas_udf(LEAKS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([index.leaks(text, question_share, answer_share) for text in texts], dtype=object)
    return find(text)


def benchmark_leaks(text: Column, benchmark: DataFrame, threshold: float = 0.6, question_share: float = 0.8,
                    answer_share: float = 0.5, min_words: int = 5) -> Column:
    """For a text column, the benchmark items that it contains (an array, empty if there are none).

    ``benchmark`` has ``item_id`` and ``text``. Fewer than ``min_words`` words often stand in a text
    by chance, so such an item counts only where it is a whole sentence or line, or several. Items
    without words or id are not searched. A large benchmark is searched in parts of bounded size;
    word statistics always cover all longer items.
    """
    words = F.pandas_udf(lambda texts: texts.map(plain_words), T.ArrayType(T.BinaryType()))
    items = (benchmark.select(F.col("item_id").cast("long"), "text", words("text").alias("words"))
             .where((F.size("words") > 0) & F.col("item_id").isNotNull()).persist())
    scored = F.size("words") >= min_words
    total, size, length = items.agg(F.count_if(scored), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)),
                                    F.avg(F.when(scored, F.size("words")))).first()
    frequency = items.where(scored).select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    parts = -(-size // INDEX_BYTES)
    found = []
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        counts = frequency.join(chosen.select(F.explode("words").alias("word")), "word", "left_semi")
        index = build_index([tuple(row) for row in chosen.select("item_id", "text").collect()],
                            {bytes(row["word"]): row["count"] for row in counts.collect()}, total, length, threshold, min_words)
        found.append(_leak_column(text, index, question_share, answer_share))
    items.unpersist()
    return F.concat(*found) if found else F.array().cast(LEAKS)


def find_leaks(docs: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """One row per leaked item and document: ``doc_id``, ``item_id``, ``score`` and both overlaps.

    Whole texts are searched; null and empty texts leak nothing. Repeated documents give
    repeated rows. ``limits`` are those of :func:`benchmark_leaks`.
    """
    leaks = benchmark_leaks(F.col("text"), benchmark, **limits)
    return docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """The documents that contain no benchmark item, with all columns."""
    return docs.where(F.size(benchmark_leaks(F.col("text"), benchmark, **limits)) == 0)
