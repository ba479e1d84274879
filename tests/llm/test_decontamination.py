from tessera.llm.decontamination import find_leaks, keep_uncontaminated, plain_words
from tessera.llm.queries import benchmark_contamination
from tessera.sources.tables import table_path

QUESTION = "Which river crosses the old town of the seven mills before it turns north?"
ANSWER = "The river Lorne crosses it."
FILLER = "plain words that have nothing to do with anything in the list of items " * 12


def test_same_documents_as_a_search_for_word_runs(spark, sf_dir, documents):
    items = {row["item_id"]: plain_words(row["text"]) for row in spark.read.parquet(table_path(sf_dir, "benchmark")).collect()}
    runs = {tuple(words[:8]): (i, tuple(words)) for i, words in items.items()}
    expected = set()
    for row in documents.select("doc_id", "text").collect():
        words = plain_words(row["text"])
        for at in range(len(words) - 7):
            item = runs.get(tuple(words[at:at + 8]))
            if item and tuple(words[at:at + len(item[1])]) == item[1]:
                expected.add((row["doc_id"], item[0]))
    got = {(row["doc_id"], row["item_id"]) for row in benchmark_contamination(spark, sf_dir).collect()}
    assert expected and expected <= got
    assert len(got - expected) <= 0.02 * len(got)


def test_question_and_answer_must_both_occur(spark, make_docs):
    benchmark = spark.createDataFrame(
        [(1, f"{QUESTION} {ANSWER}"), (2, None), (3, "Too short."), (4, " ".join(f"word{at}" for at in range(150)) + ". End of it all.")],
        "item_id int, text string")
    docs = make_docs([
        (1, f"{FILLER}{QUESTION}\n{ANSWER} {FILLER}"), (2, f"{FILLER}{QUESTION} {FILLER}"), (3, f"{FILLER}{ANSWER}{FILLER}"),
        (4, FILLER + f"{QUESTION} {ANSWER}".upper().replace("OLD", "ANCIENT")), (5, None), (6, ""), (7, "Too short."), (9, "This is too short. It is"),
        (8, FILLER * 40 + " ".join(f"word{at}" for at in range(150)) + ". End of it all."), (None, f"{QUESTION} {ANSWER}")])
    found = sorted((row["doc_id"] or 0, row["item_id"]) for row in find_leaks(docs, benchmark).collect())
    assert found == [(0, 1), (1, 1), (4, 1), (7, 3), (8, 4)]
    kept = keep_uncontaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [2, 3, 5, 6, 9]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), benchmark).count() == 0


def test_a_later_copy_counts_when_an_earlier_passage_scores_as_high(spark, make_docs):
    long_item = " ".join(f"word{at}" for at in range(60)) + ". So this one ends in the"
    benchmark = spark.createDataFrame([(1, f"{QUESTION} {ANSWER}"), (2, long_item)], "item_id int, text string")
    edited = f"{QUESTION} {ANSWER}".replace("old", "ancient")
    docs = make_docs([(1, f"{QUESTION} {FILLER * 4}{edited} {FILLER}"), (2, f"{FILLER * 40}{long_item} {FILLER}"),
                      (3, f"{QUESTION} {FILLER * 4}{QUESTION}")])
    assert sorted((row["doc_id"], row["item_id"]) for row in find_leaks(docs, benchmark).collect()) == [(1, 1), (2, 2)]


def test_a_part_of_one_word_must_stand_beside_the_other_part(spark, make_docs):
    benchmark = spark.createDataFrame([(1, f"{QUESTION} Lorne."), (2, "Lorne? Mind the low bridge behind the mill")],
                                      "item_id int, text string")
    docs = make_docs([(1, f"{FILLER}{QUESTION} {FILLER}"), (2, f"{FILLER}{QUESTION} Lorne. {FILLER}"), (3, f"Lorne {FILLER}{QUESTION}"),
                      (4, f"{FILLER}{QUESTION.replace('north', 'south')} Lorne. {FILLER}"),
                      (5, f"{FILLER}Mind the low bridge behind the mill"), (6, f"{FILLER}Lorne: mind the low bridge behind the mill")])
    assert sorted((row["doc_id"], row["item_id"]) for row in find_leaks(docs, benchmark).collect()) == [(2, 1), (4, 1), (6, 2)]


def test_text_without_spaces_is_searched_by_character(spark, make_docs):
    item = "Lorne！哪条河在北转之前流过有七座磨坊的老城？洛恩河流过那里。"
    other = "今天天气很好，我们去公园散步，然后回家吃晚饭。"
    docs = make_docs([(1, f"{other * 9}{item}{other}"), (2, other * 9), (3, f"{other}{item.split('？')[0]}？{other}")])
    found = find_leaks(docs, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert [(row["doc_id"], row["item_id"]) for row in found.collect()] == [(1, 1)]


def test_short_items_count_as_whole_sentences_or_lines(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "Who won? Nobody."), (2, "Nobody won"), (3, "...")], "item_id int, text string")
    docs = make_docs([(1, f"{FILLER}. Who won? Nobody. {FILLER}"), (2, "Who won? Nobody did."), (3, f"{FILLER}\nNOBODY WON\n{FILLER}"),
                      (4, "Nobody won anything. ..."), (5, "So who won? Nobody.")])
    found = sorted((row["doc_id"], row["item_id"]) for row in find_leaks(docs, benchmark).collect())
    assert found == [(1, 1), (3, 2)]
