"""Toxicity scores from a chain of classifiers.

The categories are predicted one after the other. Each linear model sees telling words of the
text and the probabilities of all earlier categories. In training those probabilities come from
models that have not seen the document (out-of-fold predictions), so a later model does not learn
to trust its predecessors more than they deserve on new text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import local_frame

STEM_BYTES = 6
WORD_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256))
SYMBOL_BYTES = bytes(32 if byte > 127 or chr(byte).isalnum() else byte for byte in range(256))


def terms_of(text: str | None) -> dict[bytes, float]:
    """How densely a whole text uses each of its lower-case words, word stems and runs of symbols.

    A stem is the start of a longer word, with a hyphen; it catches inflected and compound forms.
    Density grows with the term's share of all words and reaches 1 at a share of 1 in 30.
    """
    data = (text or "").lower().encode("utf-8", "surrogatepass")
    counts = Counter(data.translate(WORD_BYTES).split())
    total = counts.total()
    stems: Counter = Counter()
    for word, count in counts.items():
        if len(word) > STEM_BYTES:
            stems[word[:STEM_BYTES] + b"-"] += count
    counts += stems
    counts.update(data.translate(SYMBOL_BYTES).split())
    return {term: min(1.0, 30 * count / max(1, total)) for term, count in counts.items()}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit_logistic(rows: np.ndarray, truth: np.ndarray, penalty: float = 1e-5, rounds: int = 300) -> np.ndarray:
    """Weights (the last is the intercept) of a logistic regression, by accelerated gradient descent."""
    rows = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float32)
    truth = truth.astype(np.float32)
    direction = np.ones(rows.shape[1], np.float32)
    for _ in range(20):
        direction = rows.T @ (rows @ direction)
        direction /= np.linalg.norm(direction)
    step = 1 / (0.3 * np.linalg.norm(rows.T @ (rows @ direction)) / len(rows) + penalty)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for done in range(rounds):
        slope = rows.T @ (_sigmoid(rows @ ahead) - truth) / len(rows) + penalty * ahead
        previous, weights = weights, ahead - step * slope
        ahead = weights + done / (done + 3) * (weights - previous)
    return weights


@dataclass(frozen=True)
class ToxicityChain:
    """``weights`` by category: one for each term, for each earlier category, and the intercept."""
    terms: dict[bytes, int]
    weights: dict[str, np.ndarray]

    def predict(self, text: str | None) -> list[float]:
        """The probability of every category; 0 for a text without any term."""
        held = terms_of(text)
        if not held or not self.terms:
            return [0.0] * len(self.weights)
        found = [(self.terms[term], density) for term, density in held.items() if term in self.terms]
        places, densities = [place for place, _ in found], np.array([density for _, density in found])
        earlier: list[float] = []
        for weights in self.weights.values():
            score = weights[places] @ densities + weights[len(self.terms):-1] @ np.array(earlier) + weights[-1]
            earlier.append(float(_sigmoid(score)))
        return earlier


def telling_terms(rows: DataFrame, categories: list[str], terms_per_category: int) -> list[bytes]:
    """The terms whose density differs most surely between the two classes of each category."""
    totals = rows.agg(F.count("*"), *[F.sum(name) for name in categories]).first()
    sums = rows.select(F.explode("terms").alias("term", "density"), *categories).groupBy("term").agg(
        F.count("*").alias("rows"), F.sum("density").alias("all"), F.sum(F.pow("density", F.lit(2))).alias("squares"),
        *[F.sum(F.col("density") * F.col(name)).alias(name) for name in categories]).where("rows >= 3").persist()
    chosen = set()
    for name, positive in zip(categories, totals[1:]):
        share = positive / totals[0]
        surprise = F.abs(F.col(name) - F.col("all") * share) / F.sqrt(F.col("squares") * (share * (1 - share)) + 0.1)
        best = sums.orderBy(surprise.desc(), "term").limit(terms_per_category)
        chosen |= {bytes(row["term"]) for row in best.select("term").collect()}
    sums.unpersist()
    return sorted(chosen)


def fit_chain(labelled: DataFrame, categories: list[str], folds: int = 3, max_rows: int = 6000,
              terms_per_category: int = 300) -> ToxicityChain:
    """Fit one model per category, in the given order.

    ``labelled`` has ``doc_id``, ``text`` and a 0/1 column for each category; rows with a null
    among them are not used. At most about ``max_rows`` rows, chosen by a hash of ``doc_id``,
    train the models, and they see a bounded number of terms, so training does not grow with
    the corpus. Without rows every probability is 0.
    """
    usable = labelled.dropna(subset=["doc_id", *categories])
    share = max_rows / max(max_rows, usable.select("doc_id").count())
    densities = F.udf(terms_of, T.MapType(T.BinaryType(), T.DoubleType()), useArrow=True)
    rows = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select(
        "doc_id", densities("text").alias("terms"), *[F.col(name).cast("double").alias(name) for name in categories]).persist()
    if rows.isEmpty():
        return ToxicityChain({}, {name: np.zeros(at + 1) for at, name in enumerate(categories)})
    places = {term: at for at, term in enumerate(telling_terms(rows, categories, terms_per_category))}
    sample = rows.select("doc_id", *categories).distinct().toPandas().sort_values("doc_id")
    features = np.zeros((len(sample), len(places)), np.float32)
    if places:
        columns = local_frame(labelled.sparkSession, list(places.items()), "term binary, place int")
        held = rows.select("doc_id", F.explode("terms").alias("term", "density")).join(
            F.broadcast(columns), "term").select("doc_id", "place", "density").toPandas()
        features[np.searchsorted(sample["doc_id"], held["doc_id"]), held["place"]] = held["density"]
    rows.unpersist()
    fold, weights = np.arange(len(sample)) % folds, {}
    for name in categories:
        truth = sample[name].to_numpy()
        weights[name] = fit_logistic(features, truth)
        unseen = np.zeros((len(sample), 1), np.float32)
        for part in range(folds):
            held_out = fold == part
            if held_out.any() and not held_out.all():
                model = fit_logistic(features[~held_out], truth[~held_out])
                unseen[held_out, 0] = _sigmoid(features[held_out] @ model[:-1] + model[-1])
        features = np.hstack([features, unseen])
    return ToxicityChain(places, weights)


def predict_toxicity(text: Column, chain: ToxicityChain) -> Column:
    """Struct with the probability ``p_<category>`` of every category for a text column."""
    names = [f"p_{name}" for name in chain.weights]

    @F.pandas_udf(", ".join(f"{name} double" for name in names))
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([chain.predict(text) for text in texts], columns=names)
    return predict(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row per document: ``doc_id``, ``p_low_quality``, ``p_toxic`` and ``toxic``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1; without any, no text is toxic). The chain first tells junk,
    whose odd words would otherwise look like abuse, then toxic text. Null and empty
    texts have probability 0; repeated rows stay repeated.
    """
    known = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic").dropDuplicates(["doc_id"])
    chain = fit_chain(docs.select("doc_id", "text").join(known, "doc_id"), ["low_quality", "toxic"])
    return docs.select("doc_id", predict_toxicity(F.col("text"), chain).alias("scores")).select(
        "doc_id", "scores.*").withColumn("toxic", F.col("p_toxic") >= threshold)
