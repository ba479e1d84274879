from itertools import combinations

from pyspark.sql import functions as F

from tessera.llm.numbering import number_rows
from tessera.llm.packing import choose_boundaries, pack
from tessera.llm.queries import packed_sequences


def padding(lengths, counts, bounds):
    return sum(count * (min(bound for bound in bounds if bound >= length) - length) for length, count in zip(lengths, counts))


def test_boundaries_are_optimal():
    lengths, counts = [1, 2, 3, 7, 8, 15, 16, 30, 31], [5, 1, 9, 2, 2, 7, 1, 3, 1]
    for buckets in range(1, 10):
        best = min(padding(lengths, counts, [*inner, 31]) for inner in combinations(lengths[:-1], buckets - 1))
        bounds = choose_boundaries(lengths, counts, buckets)
        assert len(bounds) <= buckets and padding(lengths, counts, bounds) == best
    assert choose_boundaries([4], [1], 3) == [4]


def test_all_tokens_are_packed_within_the_budget(spark, sf_dir, documents):
    packed = packed_sequences(spark, sf_dir).cache()
    assert packed.select("doc_id").distinct().count() == documents.count()
    batches = packed.where("n_tokens > 0").groupBy("padded_tokens", "batch").agg(
        F.count("*").alias("rows"), F.max("place").alias("last"), F.max("n_tokens").alias("longest"))
    assert batches.where("rows * padded_tokens > 65536 or last + 1 <> rows or longest > padded_tokens").count() == 0
    gaps = packed.groupBy("doc_id").agg((F.max(F.col("first_token") + F.col("n_tokens")) - F.sum("n_tokens")).alias("gap"))
    assert gaps.where("gap <> 0").count() == 0


def test_odd_rows(make_docs):
    docs = make_docs([(1, None), (2, ""), (3, "a b c"), (3, "a b c"), (None, "d"), (4, "word " * 3000), (5, "x" * 30_000)])
    rows = pack(docs, max_tokens=1024, buckets=3, batch_tokens=2048).collect()
    assert sorted((row["doc_id"], row["batch"]) for row in rows if row["n_tokens"] == 0) == [(1, None), (2, None)]
    assert sum(row["doc_id"] == 3 for row in rows) == 2 and sum(row["doc_id"] == 4 for row in rows) == 3
    assert pack(docs.limit(0)).count() == 0


def test_numbers_have_no_gaps(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("part"), (F.col("id") % 5).alias("step"), "id")
    numbered = number_rows(rows, ["part"], ["step"], ["id"], "number", rows_per_block=70).toPandas()
    for _, part in numbered.groupby("part"):
        part = part.sort_values("number")
        assert list(part["number"]) == list(range(len(part))) and part["step"].is_monotonic_increasing
