from feedlake.llm.decontamination import find_leaks, remove_leaks

# Made-up questions and documents.
ITEMS = [(1, "Maria has 12 apples and gives 5 apples to her brother Tom. How many apples does Maria have now?"),
         (2, "A train drives 300 km in 4 hours. What is its mean speed over the whole way?"), (3, "Too short"), (4, None)]
DOCS = [(10, "Here it is:\n" + ITEMS[0][1] + " Answer below."),
        (11, "old quiz. Peter has 7 apples and gives 2 apples to her brother Karl. How many apples does Peter have now?"),
        (12, "Peter has 7 apples and gives 2 apples to her brother Karl. How many apples does Susan have now? Susan Eva"),
        (13, "A train drives 90 miles in 3 days! What is its mean speed over the whole way"),
        (14, "Apples are sold by the brother of a train driver, and many of them travel 300 km."), (15, None), (16, ""), (17, "one two"),
        (18, "A train drives 300 km in 4 hours.")]


def test_finds_questions_with_other_values(spark):
    docs = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, item_id string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in find_leaks(docs, items).collect()}
    assert {(10, 1), (11, 1), (13, 2)} <= set(found) <= {(10, 1), (11, 1), (12, 1), (13, 2)}
    assert found[10, 1] == found[11, 1] == 1
    kept = remove_leaks(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {14, 15, 16, 17, 18}


def test_values_must_match_one_to_one(spark):
    items = spark.createDataFrame([(1, "Ann met Bob and Ann saw Bob when Ann and Bob were at home with Ann")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Eva met Jim and Eva saw Jim when Eva and Jim were at home with Eva"),
                                  (2, "Eva met Jim and Kim saw Tim when Lea and Max were at home with Zoe")], "doc_id long, text string")
    assert [r.doc_id for r in find_leaks(docs, items).collect()] == [1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_leaks(none, items).count() == 0
    assert find_leaks(spark.createDataFrame(DOCS, "doc_id long, text string"), items.limit(0)).count() == 0


def test_finds_questions_with_more_words_or_longer_numbers(spark):
    # Made-up questions.
    question = "a box of pens costs 12 dollars and a box of nibs costs 7 dollars so how much do both of them cost"
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = spark.createDataFrame([(1, question.replace("nibs", "very small nibs")), (2, question.replace("12", "12.50").replace("7", "7.25")),
                                  (3, question.replace(" so", "").replace("both of", "both")), (4, "a box of pens costs 12 dollars and that is all")],
                                 "doc_id long, text string")
    assert {r.doc_id for r in find_leaks(docs, items).collect()} == {1, 2, 3}


def test_finds_excerpts_of_long_questions(spark):
    # A made-up question of words that all differ.
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = spark.createDataFrame([(1, "see " + " ".join(words[90:105]) + " there"), (2, "see " + " ".join(words[90:98]) + " there")], "doc_id long, text string")
    assert [r.doc_id for r in find_leaks(docs, items).collect()] == [1]


def test_finds_questions_in_other_letter_case(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = spark.createDataFrame([(1, ITEMS[0][1].lower()), (2, ITEMS[0][1].upper()), (3, ITEMS[1][1].title()), (4, "LOUD " * 50_000)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(1, 1), (2, 1), (3, 2)}
