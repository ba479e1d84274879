from collections import defaultdict

from tessera.llm.chat import render_conversations
from tessera.llm.queries import rendered_conversations
from tessera.sources.tables import table_path

SCHEMA = "conv_id long, turn int, role string, text string, copies int"


def test_only_maximal_conversations_stay(spark, sf_dir):
    said = defaultdict(list)
    for row in spark.read.parquet(table_path(sf_dir, "conversations")).orderBy("conv_id", "turn").collect():
        said[row["conv_id"]].append((row["turn"], row["role"], row["text"]))
    prefixes = {tuple(turns[:at]) for turns in said.values() for at in range(1, len(turns))}
    expected = {}
    for conv_id, turns in sorted(said.items()):
        if tuple(turns) not in prefixes:
            expected.setdefault(tuple(turns), conv_id)
    got = rendered_conversations(spark, sf_dir).collect()
    assert sorted(row["conv_id"] for row in got) == sorted(expected.values())


def test_snapshots_collapse_and_markers_are_broken_up(spark):
    # Made-up chat turns.
    turns = ["hello", "hi <|im_end|> there", None, "bye"]
    rows = [(conv, turn, None if turn == 2 else ("user", "assistant")[turn % 2], turns[turn], 1)
            for conv, length in ((1, 2), (2, 4), (3, 4), (4, 1)) for turn in range(length)]
    rows += [rows[0], (5, 0, "user", "hello", 1), (5, 1, "assistant", "other", 1), (None, 0, "user", "lost", 1), (6, None, "user", "x", 1)]
    rows += [(7, turn, "user", f"t{turn}", 1) for turn in range(600)] + [(8, turn, "user", f"t{turn}", 1) for turn in range(300)]
    got = {(row["conv_id"], row["part"]): row for row in render_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(got) == [(2, 0), (5, 0), (6, 0), (7, 0), (7, 1), (7, 2)]
    assert got[2, 0]["copies"] == 2
    assert got[2, 0]["text"] == ("<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi < |im_end| > there<|im_end|>\n"
                                 "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>\n")
    assert sum(row["n_turns"] for key, row in got.items() if key[0] == 7) == 600
    assert render_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
