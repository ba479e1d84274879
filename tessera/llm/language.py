"""Language identification in two steps: first the language family, then the language in it.

Closely related languages share most letter sequences, so one model for all languages spends
its weights on telling families apart. Here linear support vector machines first vote on the
family, and machines trained only on two languages of that family, one against one, decide
between them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import local_frame

# Families of common written languages by ISO 639-1 code; any other language is its own family.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb",
    "romance": "fr es pt it ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "indic": "hi ur bn mr ne pa gu",
    "turkic": "tr az kk uz ky tk",
    "semitic": "ar he mt am",
    "uralic": "fi et hu",
    "malayic": "id ms jv su",
}
UNKNOWN = "und"
FEATURES = 2048
BYTES_AT_ONCE = 1 << 20
# ASCII characters that are no letters separate words; other bytes belong to non-ASCII letters.
SEPARATORS = bytes(byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256))


def family_of(language: str) -> str:
    return next((family for family, codes in FAMILIES.items() if language in codes.split()), language)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def letter_triples(text: str) -> np.ndarray | None:
    """Relative frequency of hashed byte triples of the lower-cased whole text; None without letters."""
    if not has_letter(text):
        return None
    data = np.frombuffer(b" %b " % b" ".join(
        text.lower().encode("utf-8", "surrogatepass").translate(SEPARATORS).split()), np.uint8)
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(data) - 2, BYTES_AT_ONCE):
        part = data[at:at + BYTES_AT_ONCE + 2].astype(np.uint32)
        triples = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761) >> np.uint32(21)
        counts += np.bincount(triples, minlength=FEATURES)
    return (counts / counts.sum()).astype(np.float32)


@F.pandas_udf(T.ArrayType(T.FloatType()))
def triple_features(texts: pd.Series) -> pd.Series:
    return pd.Series([None if text is None else letter_triples(text) for text in texts], dtype=object)


@dataclass(frozen=True)
class Duel:
    """One machine that separates two names: above zero it votes for ``first``."""
    first: str
    second: str
    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class LanguageModel:
    families: dict[str, list[str]]
    duels: dict[tuple[str, str], Duel]

    def _elect(self, names: list[str], features: np.ndarray) -> tuple[str, float]:
        """The name that wins most duels, and how sure the closest of its duels was (0 to 1)."""
        shares = {name: [] for name in names}
        for pair in combinations(names, 2):
            duel = self.duels[pair]
            share = 1 / (1 + np.exp(-np.clip(4 * (features @ duel.weights + duel.intercept), -30, 30)))
            shares[duel.first].append(share)
            shares[duel.second].append(1 - share)
        best = max(names, key=lambda name: (sum(share > 0.5 for share in shares[name]), sum(shares[name])))
        return best, float(min(shares[best], default=1.0))

    def predict(self, text: str | None) -> tuple[str, float]:
        features = None if text is None or not self.families else letter_triples(text)
        if features is None:
            return UNKNOWN, 0.0
        family, family_score = self._elect(sorted(self.families), features)
        language, score = self._elect(self.families[family], features)
        return language, family_score * score


def fit_machine(features: np.ndarray, signs: np.ndarray, penalty: float = 1e-3, rounds: int = 150) -> np.ndarray:
    """Weights (the last is the intercept) of a linear machine with squared hinge loss.

    Accelerated gradient descent over standardised features; ``signs`` holds 1 and -1.
    """
    mean, spread = features.mean(0), features.std(0) + 1e-9
    signs = signs.astype(np.float32)
    rows = np.hstack([(features - mean) / spread, np.ones((len(features), 1))]).astype(np.float32)
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())).astype(np.float32)
    direction = np.ones(rows.shape[1], np.float32)
    for _ in range(20):
        direction = rows.T @ (share * (rows @ direction))
        direction /= np.linalg.norm(direction)
    step = 1 / (2.2 * np.linalg.norm(rows.T @ (share * (rows @ direction))) + penalty)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for done in range(rounds):
        missing = np.maximum(0, 1 - signs * (rows @ ahead))
        previous, weights = weights, ahead - step * (penalty * ahead - 2 * rows.T @ (share * signs * missing))
        ahead = weights + done / (done + 3) * (weights - previous)
    plain = weights[:-1] / spread
    return np.append(plain, weights[-1] - plain @ mean)


def _fit_duel(pair: pd.DataFrame) -> pd.DataFrame:
    weights = fit_machine(np.stack(pair["features"]), pair["side"].to_numpy())
    return pd.DataFrame({"first": pair["first"][:1], "second": pair["second"][:1], "weights": [weights.tolist()]})


def fit_language_model(docs: DataFrame, rows_per_language: int = 250) -> LanguageModel:
    """Fit the machines on whole texts of ``docs`` with a known ``lang``.

    Training uses at most ``rows_per_language`` documents of each language, chosen by a hash
    of ``doc_id``, so its cost and memory do not grow with the corpus; each machine is fitted
    in a task of its own. Rows without language or letters are not used. An empty table gives
    a model that knows no language.
    """
    spark = docs.sparkSession
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where("lang is not null and doc_id is not null").select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_language)
              .select(F.col("doc_id").alias("chosen_id")).distinct())
    rows = (docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["chosen_id"], "left_semi")
            .where("lang is not null").select("lang", triple_features("text").alias("features")).persist())
    # A filter on the features before they are stored would move below the join, to all documents.
    known = rows.where("features is not null")
    families: dict[str, list[str]] = {}
    for language in sorted(row["lang"] for row in known.select("lang").distinct().collect()):
        families.setdefault(family_of(language), []).append(language)
    contests = [sorted(families.items()), *[[(name, [name]) for name in members] for members in families.values()]]
    sides = [(language, first, second, side) for contest in contests
             for (first, members), (second, others) in combinations(contest, 2)
             for side, languages in ((1, members), (-1, others)) for language in languages]
    duels = {}
    if sides:
        sides = local_frame(spark, sides, "lang string, first string, second string, side int")
        fitted = known.join(F.broadcast(sides), "lang").groupBy("first", "second").applyInPandas(
            _fit_duel, "first string, second string, weights array<double>")
        duels = {(row["first"], row["second"]): Duel(
            row["first"], row["second"], np.array(row["weights"][:-1]), row["weights"][-1]) for row in fitted.collect()}
    rows.unpersist()
    return LanguageModel(families, duels)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang``, ``score`` for a text column; ``und`` and 0 for a null or letterless text."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang", "score"])
    return predict(text)


@F.pandas_udf(T.BooleanType())
def has_letters(texts: pd.Series) -> pd.Series:
    return pd.Series([has_letter(text) for text in texts], dtype=bool)


def is_held_out(doc_id: Column) -> Column:
    """One document in four, by checksum of its id, never trains a model (false for a null id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.

    The model learns from documents that are not held out; a prediction sees nothing but the
    text. Repeated rows stay repeated.
    """
    model = fit_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), "found.score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose text has a recognisable language, with all columns.

    Null texts and texts without a letter are rejected. If no document tells its language, there
    is nothing to learn from, and all other texts stay.
    """
    model = fit_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    if not model.families:
        return docs.where(has_letters("text"))
    return docs.where(predict_language(F.col("text"), model)["lang"] != UNKNOWN)
