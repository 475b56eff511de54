import re

from ledgerlake.llm.decontamination import contaminated

# Made up for the tests: school questions and texts that repeat or alter them.
ITEMS = [
    (1, "On Monday the baker Anna sold 12 loaves of bread for 3.50 euros each and gave 12 more away. How much money did Anna take that day?"),
    (2, "A train leaves the station and travels 60 km in two hours before it stops. What was the average speed of the train?"),
    (3, "Too short item"),
    (4, None),
    (5, "Anyone may walk along the river where the old mill stood before the great flood carried it away."),
]
DOCS = [
    (10, "Some words first. " + ITEMS[0][1] + " Some words after."),
    (11, "Quiz night! On monday the baker Maria Lee sold 7 loaves of bread for 2 euros each and gave 7 more away. How much money did Maria Lee take that day?"),
    (12, "On Monday the baker Anna sold 12 loaves of bread for 3.50 euros each and gave 15 more away. How much money did Tom take that day?"),
    (13, "A train leaves the station and travels 95 miles in two hours before it stops. What was the average speed of the train?"),
    (14, "A train leaves the station and nobody knows where it goes. Too short item"),
    (15, None),
    (16, ""),
    (17, "filler text here. " * 2000 + ITEMS[4][1].upper()),
    (None, ITEMS[1][1]),
]


def test_exact_and_reparameterised_items_are_found(spark):
    docs = spark.createDataFrame([(*r, 5) for r in DOCS + DOCS[:1]], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(*r, 1) for r in ITEMS + ITEMS[:1]], "item_id long, text string, share int")
    got = {(r.doc_id, r.item_id): r.same_values for r in contaminated(docs, items).collect()}
    assert got == {(10, 1): True, (11, 1): False, (13, 2): False, (14, 3): True, (17, 5): True}
    assert contaminated(docs, items.limit(0)).count() == 0
    assert contaminated(docs.limit(0), items).count() == 0


def test_names_that_open_sentences_may_be_exchanged(spark):
    # Made up for the test.
    items = spark.createDataFrame([(1, "Anna has 3 apples. Ben has 4. How many do they have?")], "item_id long, text string")
    texts = ["Maria has 5 apples. Tom has 7. How many do they have?", "Some words first. Maria has 5 apples. Maria has 7. How many do they have?", "Anna has 3 apples. Ben has 4. How many do they have?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.share, r.same_values) for r in contaminated(docs, items).collect()} == {(0, 1.0, False), (2, 1.0, True)}


def test_copied_passages_equal_a_plain_search(spark, data_dir):
    base = f"{data_dir}/../sf0.01"
    docs, items = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet")
    plain = lambda t: " ".join(re.findall(r"\w+", t.lower()))
    texts = {r.doc_id: plain(r.text) for r in docs.collect() if r.text}
    want = {(d, r.item_id) for r in items.collect() for d, t in texts.items() if plain(r.text) in t}
    assert want == {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()}


def test_names_must_fit_over_all_of_an_item(spark):
    # Made up for the test: a name that stands for two, with and without a word put in between.
    items = spark.createDataFrame([(1, "Near the old mill Anna met Ben at noon and later that day Anna told Ben about the lost red boat")], "item_id long, text string")
    text = "near the old mill Carl met Dora at noon and later {}that day {} told {} about the lost red boat"
    docs = [text.format(word, *names) for word in ("", "very ") for names in (("Carl", "Dora"), ("Emil", "Fritz"))]
    docs.append(docs[2] + ". So it went. " + docs[2].replace("Carl", "Gert").replace("Dora", "Hans"))
    got = contaminated(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), items, share=0.75).collect()
    assert {r.doc_id for r in got} == {0, 2, 4}


def test_lists_of_numbers_match_by_their_values(spark):
    # Made up for the test: long lists of numbers, of which only one is copied.
    numbers = lambda start, n: " ".join(str(start + 7 * i % 1000) for i in range(n))
    items = spark.createDataFrame([(i, f"Sort {numbers(1000 * i, 40)}") for i in range(1, 51)], "item_id long, text string")
    docs = spark.createDataFrame([(1, numbers(100000, 5000)), (2, "Here: sort " + numbers(3000, 40))], "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.same_values) for r in contaminated(docs, items).collect()} == {(2, 3, True)}


def test_items_shorter_than_a_window_are_found_as_they_are(spark):
    # Made up for the test.
    items = spark.createDataFrame([(1, "What is 7 squared?"), (2, "Name Paris' river"), (3, "!")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "So what is 7 squared, then"), (2, "so what is 8 squared"), (3, "what is squared"), (4, "name Paris river!")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(1, 1), (4, 2)}
