from pyspark.sql import functions as F

from tessera.llm.toxicity import fit_chain, predict_toxicity, score_toxicity
from tessera.sources.tables import table_path


def test_toxic_documents_are_found_in_unseen_text(spark, sf_dir, documents):
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    rows = documents.select("doc_id", "text").join(labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"), "doc_id")
    chain = fit_chain(rows.where("doc_id % 4 <> 0"), ["low_quality", "toxic"])
    unseen = rows.where("doc_id % 4 = 0").select("toxic", predict_toxicity(F.col("text"), chain)["p_toxic"].alias("p")).collect()
    toxic = [row["p"] for row in unseen if row["toxic"]]
    clean = [row["p"] for row in unseen if not row["toxic"]]
    assert sum(p >= 0.3 for p in toxic) >= 0.6 * len(toxic)
    assert sum(p >= 0.3 for p in clean) <= 0.05 * len(clean)


def test_odd_rows(spark, make_docs):
    # Made-up mild insults stand for toxic text.
    texts = {at: f"a fine day number {at} " * 3 + ("you idiot clown" if at % 4 == 0 else "with friends") for at in range(200)}
    docs = make_docs([*texts.items(), (300, None), (301, ""), (None, "idiot clown idiot"), (4, texts[4])])
    labels = spark.createDataFrame([(at, 1, int(at % 4 == 0)) for at in range(150)] + [(151, None, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    rows = score_toxicity(docs, labels).collect()
    assert len(rows) == 204
    assert all(row["toxic"] == (row["doc_id"] % 4 == 0) for row in rows if row["doc_id"] is not None and row["doc_id"] < 200)
    assert not any(row["toxic"] for row in rows if row["doc_id"] in (300, 301))
    assert score_toxicity(docs, labels.limit(0)).where("not toxic").count() == 204
    assert score_toxicity(docs.limit(0), labels).count() == 0
