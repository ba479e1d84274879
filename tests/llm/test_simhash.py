import numpy as np
import xxhash

from tessera.llm.components import connected_components
from tessera.llm.queries import simhash_near_duplicates
from tessera.llm.simhash import covering_masks, fingerprint_links, keep_one_of_each_group, near_duplicates


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[at:at + 4]) for at in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def slow_components(prints, radius=4):
    """Smallest id reachable from every document, by comparing all pairs."""
    values = np.array([prints[i] for i in sorted(prints)], np.uint64)
    ids, parent = sorted(prints), list(range(len(prints)))

    def root(at):
        while parent[at] != at:
            at = parent[at]
        return at
    for at in range(len(ids)):
        for other in np.flatnonzero(np.bitwise_count(values[at + 1:] ^ values[at]) <= radius) + at + 1:
            one, two = sorted((root(at), root(other)))
            parent[two] = one
    return {i: ids[root(at)] for at, i in enumerate(ids)}


def test_groups_match_comparison_of_all_pairs(spark, sf_dir, documents):
    texts = {row["doc_id"]: row["text"] for row in documents.select("doc_id", "text").collect()}
    prints = {i: slow_fingerprint(text) for i, text in texts.items()}
    expected = slow_components(prints)
    got = {row["doc_id"]: row for row in simhash_near_duplicates(spark, sf_dir).collect()}
    assert {i: row["fingerprint"] for i, row in got.items()} == {i: f"{value:016x}" for i, value in prints.items()}
    assert {i: row["component_id"] for i, row in got.items()} == expected


def test_every_pair_within_the_radius_meets_in_a_table():
    random = np.random.default_rng(1)
    masks = np.array(covering_masks(4), np.int64).view(np.uint64)
    for _ in range(3000):
        flipped = sum(1 << int(bit) for bit in random.choice(64, 4, replace=False))
        assert (masks & np.uint64(flipped) == 0).any()


def test_large_buckets_lose_no_link(spark):
    random = np.random.default_rng(2)
    centre = 0x0F0F_3355_00FF_1234
    values = {centre} | {centre ^ sum(1 << int(bit) for bit in random.choice(24, 3, replace=False)) for _ in range(3000)}
    values |= {centre ^ 0xFFFF_0000_0000_0000}
    links = fingerprint_links(spark.createDataFrame([(value,) for value in sorted(values) if value < 1 << 63], "fingerprint long"))
    groups = {row["component"] for row in connected_components(links).collect()}
    assert len(groups) == 1


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(at, at + 1) for at in range(60)] + [(100, 101), (7, 7)], "src long, dst long")
    found = {row["node"]: row["component"] for row in connected_components(links).collect()}
    assert found == {**{at: 0 for at in range(61)}, 100: 100, 101: 100}
    assert connected_components(links.limit(0)).count() == 0


def test_odd_rows(make_docs):
    docs = make_docs([(1, None), (2, ""), (3, "one two"), (3, "one two"), (5, "ONE  two"), (None, "one two"), (None, "alone")])
    got = sorted((row["doc_id"] or 0, row["component_id"]) for row in near_duplicates(docs).collect() if row["component_id"])
    assert got == [(0, 3), (1, 1), (2, 1), (3, 3), (3, 3), (5, 3)]
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] or 0 for row in kept.collect()) == [0, 0, 1, 3]
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_stay(make_docs):
    long = " ".join(f"word{at}" for at in range(60))
    docs = make_docs([(1, long), (3, long), (3, "something else entirely here"), (3, "something else entirely here"),
                      (3, "and a third text without any likeness"), (4, "something else entirely here")])
    kept = sorted((row["doc_id"], row["text"]) for row in keep_one_of_each_group(docs).collect())
    assert kept == [(1, long), (3, "and a third text without any likeness"), (3, "something else entirely here")]
