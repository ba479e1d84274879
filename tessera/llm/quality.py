"""Quality rules whose cutoffs are certified on labelled documents.

A fixed cutoff gives no promise about the good documents it throws away. Here one half of the
labelled good documents proposes a sequence of cutoffs from lenient to strict, and the other half
tests them: a step is taken only if an exact binomial test shows that at most a given share of
good documents is rejected. Each stratum (a language, say) is tested on its own, and the error
level is divided by the number of strata, so the promise holds for all of them together.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import local_frame, materialize

WHITE_SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
#: What the rules look at; a document is rejected if a value is above its stratum's cutoff.
SIGNALS = {
    "symbol_share": "n_symbols / n_words",
    "duplicate_line_share": "n_dup_lines / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "capital_share": "n_capitals / word_chars",
    "word_length": "word_chars / n_words",
}
#: Shares of proposing good documents that a cutoff leaves below itself, from lenient to strict.
LEVELS = [1.0, 0.999, 0.998, 0.996, 0.993, 0.99, 0.985]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found more than once in the text."""
    windows = len(words) - WINDOW + 1
    if windows < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(windows, np.uint64)
    for at in range(WINDOW):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[at:at + windows]
    _, owner, counts = np.unique(keys, return_inverse=True, return_counts=True)
    if len(counts) == windows:
        return 0
    repeated, covered = counts[owner] > 1, np.zeros(len(words), bool)
    for at in range(WINDOW):
        covered[at:at + windows] |= repeated
    return int(covered.sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for a whole text; all zero for null."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    letters = np.frombuffer(data, np.uint8)
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), int(((letters >= 65) & (letters <= 90)).sum()))


def measures(text: Column) -> Column:
    """Struct of the LONG values ``MEASURES`` for a text column."""
    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure_text(text) for text in texts], columns=MEASURES, dtype="int64")
    return measure(text)


def binomial_tail(rejected: int, total: int, share: float) -> float:
    """Exact probability of at most ``rejected`` rejections if the true share is ``share``."""
    if not total:
        return 1.0
    return min(1.0, math.fsum(math.exp(
        math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
        + k * math.log(share) + (total - k) * math.log1p(-share)) for k in range(rejected + 1)))


def certified_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """The strictest certified cutoff of every signal and stratum.

    ``labelled`` holds good documents that pass the fixed limits, each text once: ``text_hash``,
    ``stratum`` and the signals. Returns ``stratum`` and one column per signal. With probability
    ``1 - error`` no stratum loses more than ``max_false_rejection`` of such documents by all
    signals together. A stratum with too
    few labels to show that has no row. The driver handles one row of counts per stratum.
    """
    halves = labelled.withColumn("proposes", F.pmod(F.xxhash64("text_hash"), F.lit(2)) == 0)
    levels = F.array(*map(F.lit, LEVELS))
    proposed = halves.where("proposes").groupBy("stratum").agg(
        *[F.percentile_approx(name, levels, 10_000).alias(f"{name}_cutoffs") for name in SIGNALS])
    tested = halves.where("not proposes").join(proposed, "stratum")

    def rejects(level: int) -> Column:
        return F.greatest(*[F.coalesce(F.col(name) > F.col(f"{name}_cutoffs")[level], F.lit(False)) for name in SIGNALS])
    counts = tested.groupBy("stratum").agg(
        F.count("*").alias("total"), *[F.count_if(rejects(at)).alias(f"rejected_{at}") for at in range(len(LEVELS))],
        *[F.first(f"{name}_cutoffs").alias(name) for name in SIGNALS]).collect()
    chosen = []
    for row in counts:
        passed = -1
        while passed + 1 < len(LEVELS) and binomial_tail(
                row[f"rejected_{passed + 1}"], row["total"], max_false_rejection) <= error / len(counts):
            passed += 1
        if passed >= 0:
            chosen.append((row["stratum"], *[row[name][passed] for name in SIGNALS]))
    return local_frame(labelled.sparkSession, chosen,
                       "stratum string, " + ", ".join(f"{name} double" for name in SIGNALS))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **promise: float) -> DataFrame:
    """One row per document: ``doc_id``, the measures, ``base_failed``, ``rejected_by`` and ``kept``.

    Fixed limits come first: a text fails with fewer than 10 words or more than a fifth of its
    words in repeated windows. Of the rest, those with a signal above the certified cutoff of their
    stratum are rejected; ``rejected_by`` lists the signals. ``labels`` has ``doc_id`` and
    ``quality`` (1 is good); without labels only the fixed limits apply. A null ``stratum`` forms
    a stratum of its own, a null text counts as empty, and repeated rows stay repeated; a labelled
    text counts once, however often it occurs.
    """
    found = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                        F.xxhash64("text").alias("text_hash"), measures(F.col("text")).alias("found")).select(
        "doc_id", "stratum", "text_hash", "found.*")
    found = materialize(found.withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")))
    signals = found.select("*", *[F.expr(f"case when n_words > 0 then {value} end").alias(name)
                                  for name, value in SIGNALS.items()])
    good = labels.where("quality = 1").select("doc_id").distinct()
    labelled = signals.where("not base_failed").join(good, "doc_id", "left_semi").dropDuplicates(["stratum", "text_hash"])
    cutoffs = certified_cutoffs(labelled, **promise)
    limits = cutoffs.select("stratum", *[F.col(name).alias(f"{name}_cutoff") for name in SIGNALS])
    reasons = F.array_compact(F.array(*[
        F.when(F.col(name) > F.col(f"{name}_cutoff"), F.lit(name)) for name in SIGNALS]))
    return (signals.join(F.broadcast(limits), "stratum", "left").withColumn("rejected_by", reasons)
            .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
            .select("doc_id", *MEASURES[:5], "base_failed", "kept", "rejected_by"))
