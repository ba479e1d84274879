from collections import Counter

from pyspark.sql import functions as F

from tessera.llm.quality import binomial_tail, judge_quality, measure_text
from tessera.llm.queries import quality_verdicts
from tessera.sources.tables import table_path


def slow_measures(text):
    words = text.encode().split()
    windows = [tuple(words[at:at + 5]) for at in range(len(words) - 4)]
    often = Counter(windows)
    covered = {at + step for at, window in enumerate(windows) if often[window] > 1 for step in range(5)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), sum(len(word.decode()) for word in words), sum(letter in "#*$%&|<>" for letter in text),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_counting(documents):
    texts = [row["text"] for row in documents.select("text").collect()]
    texts += ["", " \n ", "a b c d e " * 3, "é b c d", "x\n\nx\n \nx ", "a b c d e a b c d e"]
    for text in texts:
        assert measure_text(text)[:5] == slow_measures(text)
    assert measure_text(None) == (0,) * 6


def test_binomial_tail_is_exact():
    assert abs(binomial_tail(1, 3, 0.5) - 0.5) < 1e-12
    assert abs(binomial_tail(0, 200, 0.02) - 0.98 ** 200) < 1e-12
    assert binomial_tail(0, 0, 0.02) == 1


def test_few_good_documents_are_rejected(spark, sf_dir):
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where("quality = 1")
    good = quality_verdicts(spark, sf_dir).where("not base_failed").join(labels, "doc_id")
    assert good.where("not kept").count() <= 0.03 * good.count()


def test_certified_cutoffs_find_junk(spark, make_docs):
    clean = {at: " ".join(f"word{at * 7 + step}" for step in range(20)) for at in range(1500)}
    junk = {at: " ".join(f"w{at * 7 + step}###" for step in range(20)) for at in range(2000, 2050)}
    docs = make_docs([*clean.items(), *junk.items(), (1, clean[1]), (None, clean[2]), (3000, None), (3001, "short")])
    labels = spark.createDataFrame([(at, 1, 0) for at in clean] + [(at, 0, 0) for at in junk] + [(None, 1, 0), (9999, None, 0)],
                                   "doc_id long, quality int, toxic int")
    rows = judge_quality(docs, labels).collect()
    assert len(rows) == 1554
    assert not any(row["kept"] for row in rows if row["doc_id"] in junk)
    assert sum(not row["kept"] for row in rows if row["doc_id"] in clean) <= 0.02 * 1500
    assert all(row["base_failed"] for row in rows if (row["doc_id"] or 0) >= 3000)
    without = judge_quality(docs, labels.limit(0)).groupBy(F.col("kept") == ~F.col("base_failed")).count().collect()
    assert [tuple(row) for row in without] == [(True, 1554)]
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_repeated_texts_do_not_count_as_more_evidence(spark, make_docs):
    few = {at: " ".join(f"word{at * 7 + step}" for step in range(20)) + "#" * (at % 3) for at in range(60)}
    junk = (9999, " ".join(f"w{step}###" for step in range(20)))
    repeated = [(at + 100 * copy, text) for at, text in few.items() for copy in range(12)]
    for docs in (make_docs([*few.items(), junk]), make_docs([*repeated, junk])):
        labels = docs.where("doc_id < 9999").selectExpr("doc_id", "1 as quality", "0 as toxic")
        assert judge_quality(docs, labels).where("not kept").count() == 0
