import random
import re
from collections import Counter

import pytest

from tessera.llm.collocations import collocations, frequent_phrases


def slow_counts(rows, longest=5):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[at:at + size])) for at in range(len(words) - size + 1))
    return counts, totals


def slow_collocations(rows, least, keep):
    counts, totals = slow_counts(rows)
    frequent = {phrase: n for phrase, n in counts.items() if n >= least}
    inside = {(lang, phrase[at:at + size]): frequent[lang, phrase] for size in range(2, 5) for lang, phrase in frequent
              for at in range(len(phrase) - size + 1) if len(phrase) > size
              and frequent[lang, phrase] >= frequent[lang, phrase[at:at + size]]}
    found = {}
    for (lang, phrase), a in frequent.items():
        if len(phrase) > 1 and (lang, phrase) not in inside:
            score, _, left, right = min((1000 * a * totals[lang] // (counts[lang, phrase[:cut]] * counts[lang, phrase[cut:]]),
                                         cut, counts[lang, phrase[:cut]], counts[lang, phrase[cut:]]) for cut in range(1, len(phrase)))
            found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score) for lang, some in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(some)[:keep], 1)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in which some word sequences recur, with separators of every kind."""
    some = random.Random(3)
    words = ["The", "a", "éa", "ÉA", "new", "york", "times", "of", "x", "Ünder", "it's", "😀", "b-c"]
    fixed = ["New York Times", "out of the blue sky", "a\tb  c", "x x x x x x"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "; "]
    texts = ["".join(some.choice(words + fixed) + some.choice(marks) for _ in range(some.randrange(80))) for _ in range(600)]
    return [(some.choice(["en", "de", None]), text) for text in texts] + [("en", None), ("fr", ""), ("en", ". . ."), ("en", "x" * 9999)]


def test_counts_match_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(7)
    counts, totals = slow_counts(rows)
    got = {(row["lang"], row["phrase"]): row["n"] for row in frequent_phrases(docs, least=9).collect()}
    assert {key: n for key, n in got.items() if key[1]} == {
        (lang, " ".join(phrase)): n for (lang, phrase), n in counts.items() if n >= 9}
    assert {lang: n for (lang, phrase), n in got.items() if not phrase and n} == {lang: n for lang, n in totals.items() if n}


@pytest.mark.parametrize("sample, proposal_bits", [(0.0, 1 << 20), (0.02, 1 << 20), (1.0, 1 << 20), (0.1, 64)])
def test_counts_do_not_depend_on_the_sample(spark, rows, sample, proposal_bits):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = frequent_phrases(docs, 30, 5, sample, proposal_bits).where("n_words > 0").select("lang", "phrase", "n").collect()
    assert sorted(map(tuple, found)) == sorted((lang, " ".join(phrase), n) for (lang, phrase), n in slow_counts(rows)[0].items() if n >= 30)


def test_collocations_match_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(map(tuple, collocations(docs, least=20, keep=50).collect()))
    assert got == sorted(slow_collocations(rows, 20, 50)) and len(got) > 60


def test_odd_rows(make_docs):
    docs = make_docs([(1, None), (1, ""), (None, "go on"), (None, "go on")], lang=None)
    assert [tuple(row) for row in collocations(docs, least=2).collect()] == [("und", 1, "go on", 2, 2, 2, 4, 2000)]
    assert collocations(docs.limit(0)).count() == 0
