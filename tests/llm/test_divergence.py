import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm.divergence import _terms, source_divergence


def slow_divergence(rows, min_docs=10, top_terms=10):
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda a: a[0].lower(), text or "")))
             for lang, source, text in rows]
    result = []
    for lang in {row[0] for row in texts}:
        within = [(source, terms) for other, source, terms in texts if other == lang]
        found = Counter(term for _, terms in within for term in set(terms))
        kept = sorted(term for term, n in found.items() if n >= min_docs)

        def shares(groups):
            count = Counter(term for source, terms in within if source in groups for term in terms)
            total = sum(count[term] for term in kept)
            return count, {term: 1 + 10 ** 9 * (count[term] + 2) // (total + 2 * len(kept)) for term in kept}
        sources = {source for source, _ in within}
        _, usual = shares(sources)
        by_source = {source: shares({source}) for source in sources}
        for source, (count, p) in by_source.items():
            pairs = [(-sum((p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in kept), other.encode())
                     for other, (_, q) in by_source.items() if other != source]
            terms = [(-((p[term] - usual[term]) ** 2 // (p[term] + usual[term])), term.encode())
                     for term in kept if count[term] and p[term] > usual[term]]
            for part, some in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                result += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(some, 1)]
    return sorted(result)


def test_matches_brute_force(spark):
    some = random.Random(5)
    words = ["The", "the", "ÉA", "éa", "it's", "a1b", "😀", "x", "y", "z", "rare"] + [f"w{chr(97 + at)}" for at in range(20)]
    sources = {name: some.sample(words, 14) for name in ["a", "b", "Zebra", "éa", None, "only empty"]}
    rows = []
    for at in range(900):
        source = some.choice(list(sources))
        text = " ".join(some.choice(sources[source]) for _ in range(some.randrange(30)))
        rows.append((some.choice(["en", "de", None]), source, None if source == "only empty" else text))
    rows += [("fr", "a", "too few"), ("fr", "b", None), ("fr", "b", None)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    got = sorted(map(tuple, source_divergence(docs).collect()))
    assert got == slow_divergence(rows)
    assert ("fr", "a", "pair", "b", 0, 1) in got


def test_stored_documents_match_brute_force(spark, documents):
    rows = [tuple(row) for row in documents.select("lang", "source", "text").collect()]
    assert sorted(map(tuple, source_divergence(documents).collect())) == slow_divergence(rows)


def test_odd_rows(make_docs):
    assert source_divergence(make_docs([(1, None), (None, "")])).count() == 0
    assert source_divergence(make_docs([(1, "a")]).limit(0)).count() == 0


def test_only_ascii_capitals_are_lower_cased(spark):
    letters = spark.range(128, 0x11_0000).where("id not between 55296 and 57343").mapInPandas(
        lambda batches: (batch.assign(term=["A" + chr(at) for at in batch["id"]]) for batch in batches), "id long, term string")
    changed = letters.where(_terms(F.col("term"))[0] != F.concat(F.lit("a"), F.expr("substring(term, 2)")))
    assert changed.count() == 0
