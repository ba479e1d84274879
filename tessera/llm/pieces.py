"""Encoding texts into the piece ids of a merge-type SentencePiece vocabulary, and back.

A text starts as single characters. An agenda holds all neighbouring pairs that form a piece; the
best-scored pair is merged first, and each merge puts the new neighbours on the agenda.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
ROWS_AT_ONCE = 256
CHARACTERS_AT_ONCE = 1 << 19
SHORT = 48
# More than all code points and pieces together.
SYMBOLS = 1 << 22
NO_MERGE = 1 << 30


class PieceEncoder:
    """Encodes texts with one vocabulary.

    No piece of the usual vocabularies has a space mark behind another character, so merges never
    join two words and the different words of many texts are merged side by side. For a vocabulary with such
    pieces, a text is one word. Symbols are piece ids, or the size of the vocabulary plus a code
    point without a piece.
    """

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = len(self.library)
        self.pieces = {self.library.id_to_piece(at): at for at in range(self.size) if not (
            self.library.is_control(at) or self.library.is_unknown(at) or self.library.is_byte(at))}
        self.bytes = np.array([self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32)
        self.one_word = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces)
        self.word = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.cut = re.compile("(?!)" if self.one_word else f"(?<=[^ {SPACE}])[ {SPACE}]")

        self.letters = np.arange(0x11_0000) + self.size
        letters = [piece for piece in self.pieces if len(piece) == 1]
        self.letters[[ord(letter) for letter in letters]] = [self.pieces[letter] for letter in letters]
        scores = {at: self.library.get_score(at) for at in self.pieces.values()}
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.merges = {}
        for piece, at in self.pieces.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    self.merges[left * SYMBOLS + right] = ranks[scores[at]], at
        rows = [(pair, *merge) for pair, merge in sorted(self.merges.items())]
        pairs, self.ranks, self.merged = np.array([*rows, (SYMBOLS ** 2, NO_MERGE, 0)], np.int64).T.copy()
        self.pairs = pd.Index(pairs)

    def _symbol(self, part: str) -> int | None:
        return int(self.letters[ord(part)]) if len(part) == 1 else self.pieces.get(part)

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one word of any length with an agenda of its own."""
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))

        def entry(left: int, right: int) -> tuple[int, int, int, int] | None:
            pair = symbols[left] * SYMBOLS + symbols[right]
            return (self.merges[pair][0], left, pair, right) if pair in self.merges else None

        agenda = [found for at in range(end - 1) if (found := entry(at, at + 1))]
        heapify(agenda)
        while agenda:
            _, left, pair, right = heappop(agenda)
            if after[left] != right or symbols[left] * SYMBOLS + symbols[right] != pair:
                continue  # one of the two has been merged with another neighbour since
            symbols[left], after[left], after[right] = self.merges[pair][1], after[right], -1
            if after[left] < end:
                before[after[left]] = left
            for one, two in ((before[left], left), (left, after[left])):
                if one >= 0 and two < end and (found := entry(one, two)):
                    heappush(agenda, found)
        return [symbol for symbol, follower in zip(symbols, after) if follower != -1]

    def _find_merges(self, symbols: np.ndarray, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows of the merge table for the symbols at ``at`` and their followers; the last row is no merge."""
        pairs = symbols[at] * SYMBOLS + symbols[at + 1]
        return np.where(words[at] == words[at + 1], self.pairs.get_indexer(pairs), -1)

    def merge_words(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many words, given by symbols and ascending word numbers; each step merges one pair in every word."""
        done = [(symbols[:0], words[:0])]
        rows = np.full(len(symbols), -1)
        rows[:-1] = self._find_merges(symbols, words, np.arange(len(symbols) - 1))
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
            first = np.minimum.reduceat((self.ranks[rows] << 32) + np.arange(len(rows)), starts)
            unfinished = first < NO_MERGE << 32
            keep = np.repeat(unfinished, np.diff(starts, append=len(words)))
            done.append((symbols[~keep], words[~keep]))
            left = first[unfinished] & 0xFFFF_FFFF
            symbols[left] = self.merged[rows[left]]
            rows[left] = rows[left + 1]
            keep[left + 1] = False
            left = np.cumsum(keep)[left] - 1
            symbols, words, rows = symbols[keep], words[keep], rows[keep]
            for at in (left[left > 0] - 1, left[left < len(symbols) - 1]):
                rows[at] = self._find_merges(symbols, words, at)
        symbols, words = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of normalised words, one after another, and the number of ids of each word."""
        symbols = self.letters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        numbers, ends = np.repeat(np.arange(len(words)), lengths), np.cumsum(lengths)
        short = lengths[numbers] <= SHORT
        found = [self.merge_words(symbols[short], numbers[short])]
        for word in np.flatnonzero(lengths > SHORT):
            some = self.merge_long(symbols[ends[word] - lengths[word]:ends[word]].tolist())
            found.append((np.array(some), np.full(len(some), word)))
        merged, places = (np.concatenate(part) for part in zip(*found))
        order = np.argsort(places, kind="stable")
        merged, places = merged[order], places[order]

        unknown = merged >= self.size
        characters = (merged[unknown] - self.size).astype(np.uint32)
        repeats = np.ones(len(merged), np.int64)
        repeats[unknown] += np.searchsorted([0x80, 0x800, 0x1_0000], characters, "right")
        ids = np.repeat(merged, repeats).astype(np.int32)
        ids[np.repeat(unknown, repeats)] = self.bytes[np.frombuffer(
            characters.tobytes().decode("utf-32-le").encode(), np.uint8)]
        return ids, np.bincount(places, repeats, len(words)).astype(np.int64)

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of normalised parts of texts, one after another, and the number of ids of each part.

        A word that occurs several times is merged once.
        """
        numbers: defaultdict[str, int] = defaultdict(count().__next__)
        places, ends = [], []
        for part in parts:
            places += map(numbers.__getitem__, [part] if self.one_word else self.word.findall(part))
            ends.append(len(places))
        ids, lengths = self._encode_words(list(numbers))
        firsts, lengths = (np.cumsum(lengths) - lengths)[places], lengths[places]
        total = np.cumsum(lengths)
        found = ids[np.repeat(firsts - total + lengths, lengths) + np.arange(total[-1])]
        return found, np.diff(total[np.array(ends) - 1], prepend=0)

    def _parts(self, texts: list[str]) -> Iterator[tuple[int, str]]:
        """Number and normalised parts of each text. Long texts are cut before a space."""
        for number, text in enumerate(texts):
            start = 0
            while start < len(text):
                cut = self.cut.search(text, start + CHARACTERS_AT_ONCE)
                end = cut.start() if cut else len(text)
                yield number, self.library.normalize(text[start:end])[start > 0:]
                start = end

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, each with an end id, and the number of ids of each text.

        The result is compared with the library's; a difference is an error.
        """
        found, lengths = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
        waiting: list[tuple[int, str]] = []
        size = 0
        for last, (number, part) in chain(((False, part) for part in self._parts(texts)), [(True, (0, ""))]):
            waiting += [(number, part)] if part else []
            size += len(part)
            if waiting and (last or size > CHARACTERS_AT_ONCE):
                ids, counts = self._encode_parts([part for _, part in waiting])
                found.append(ids)
                np.add.at(lengths, [number for number, _ in waiting], counts)
                waiting, size = [], 0
        ids = np.insert(np.concatenate(found), np.cumsum(lengths), self.library.eos_id())
        lengths += 1
        ends = np.cumsum(lengths)
        for text, start, end, expected in zip(texts, ends - lengths, ends,
                                              self.library.encode(texts, add_eos=True, num_threads=1)):
            if ids[start:end].tolist() != expected:
                raise ValueError(f"the library encodes {text[:100]!r} differently; is this a merge-type vocabulary?")
        return ids, lengths


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def read_model(path: str | None = None) -> bytes:
    """A vocabulary file, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """The piece ids of every whole text: ``doc_id`` and ``ids``, closed by the end id.

    Null and empty texts have the end id alone. Repeated rows are encoded as often as they occur;
    other columns do not matter, and an empty table gives an empty result. The driver reads the
    vocabulary and sends it to the tasks.
    """
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            ids, lengths = _encoder(model).encode([text or "" for text in rows["text"].to_pylist()])
            ends = pa.array(np.cumsum([0, *lengths]), pa.int32())
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.ListArray.from_arrays(ends, ids)], ["doc_id", "ids"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        encode_batches, T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """The texts behind ``ids``, as the library restores them: ``doc_id``, ``ids`` and ``text``.

    Null ``ids`` are read as none. Texts come back as they were, unless the vocabulary's
    normalisation changed them or they held the space mark itself.
    """
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            ids = rows["ids"].flatten().to_numpy(zero_copy_only=False).tolist()
            ends = np.cumsum(pc.fill_null(pc.list_value_length(rows["ids"]), 0).to_numpy(zero_copy_only=False)).tolist()
            texts = _encoder(model).library.decode([ids[start:end] for start, end in zip([0, *ends], ends)], num_threads=1)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["ids"], pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    some = encoded.select("doc_id", "ids")
    return some.mapInArrow(decode_batches, T.StructType([*some.schema, T.StructField("text", T.StringType())]))
