import zlib
from itertools import product

from tessera.llm.queries import document_shards
from tessera.llm.sharding import assign_shards, hilbert_index, write_shards


def test_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3)):
        places = sorted((hilbert_index(point, bits), point) for point in product(range(2 ** bits), repeat=dimensions))
        assert [index for index, _ in places] == list(range(2 ** (bits * dimensions)))
        assert all(sum(abs(a - b) for a, b in zip(one, two)) == 1 for (_, one), (_, two) in zip(places, places[1:]))


def test_shards_are_even_and_gapless(spark, sf_dir, documents):
    shards = document_shards(spark, sf_dir).toPandas()
    texts = {row["doc_id"]: row["text"].encode() for row in documents.select("doc_id", "text").collect()}
    sizes = shards.groupby("shard")["slot"].agg(["size", "max", "nunique"])
    assert len(sizes) == 24 and sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    assert all(row.size == len(texts[row.doc_id]) + 8 and row.text_crc32 == zlib.crc32(texts[row.doc_id])
               for row in shards[["doc_id", "text_crc32"]].assign(size=shards["size"]).itertuples(index=False))


def test_files_cover_few_values(spark, documents, tmp_path):
    write_shards(documents, str(tmp_path / "shards"), ["lang", "n_chars"], shards=16)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert written.count() == documents.count()
    assert written.select("shard", "lang").distinct().count() <= 16 + 2 * 4


def test_odd_rows(make_docs):
    docs = make_docs([(1, "a"), (1, "a"), (None, None), (4, "")], lang=None)
    got = assign_shards(docs, ["lang", "n_chars"], shards=3).toPandas()
    assert sorted(got.groupby("shard").size()) == [1, 1, 2]
    assert assign_shards(docs.limit(0), ["lang"]).count() == 0
