import random

import numpy as np

from ledgerlake.llm.language_id import identify, learn_profiles
from ledgerlake.llm.queries import document_languages
from ledgerlake.llm.toxicity import Training, toxicity, train

ODD = [(None, None), (900, ""), (900, ""), (901, "123 !?\U000f0000"), (902, "a"), (903, "word " * 20000)]


def test_held_out_languages_are_recognised(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/../sf0.01/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, f"{data_dir}/../sf0.01").where("held_out").join(docs, "doc_id").where("lang is not null and lang_pred <> 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows) > 100


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(*r, "en", 1.0) for r in ODD], "doc_id long, text string, lang string, score double")
    got = identify(docs, *learn_profiles(docs)).collect()
    assert sorted((str(r.doc_id), r.lang_pred) for r in got) == [("900", "und"), ("900", "und"), ("901", "und"), ("902", "en"), ("903", "en"), ("None", "und")]
    assert {r.lang_pred for r in identify(docs, *learn_profiles(docs.limit(0))).collect()} == {"und"}


def test_new_toxic_texts_score_higher(spark):
    # Made up for the test: insults strewn into random words.
    rng = random.Random(4)
    clean = lambda: [f"w{rng.randrange(200)}" for _ in range(40)]
    rows = []
    for i in range(900):
        toxic = i % 6 == 0
        rows.append((i, " ".join(clean() + (rng.sample(["idiot", "moron", "scum", "trash"], 2) if toxic else [])), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 600").select("doc_id", "toxic")
    weights = train(docs.where("doc_id < 600").select("doc_id", "text"), labels, Training(least_texts=8))
    got = {r.doc_id: r.score for r in toxicity(docs, weights).collect()}
    held = [(got[i], t) for i, _, t in rows if i >= 600]
    assert np.mean([s >= 0.5 for s, t in held if t]) > 0.9
    assert np.mean([s >= 0.5 for s, t in held if not t]) < 0.05
    odd = toxicity(spark.createDataFrame(ODD, "doc_id long, text string"), weights).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert {r.score < 0.5 for r in toxicity(docs, train(docs, labels.limit(0))).collect()} == {True}


def test_mostly_toxic_examples_teach_as_well(spark):
    # Made up for the test: seven of ten texts hold insults.
    rng = random.Random(6)
    rows = [(i, " ".join([f"w{rng.randrange(200)}" for _ in range(40)] + (rng.sample(["idiot", "moron", "scum", "trash"], 2) if i % 10 < 7 else ["kind", "fine"])), int(i % 10 < 7)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known = docs.where("doc_id < 3400")
    scores = {r.doc_id: r.score for r in toxicity(docs, train(known, known, Training(least_texts=8))).collect()}
    assert np.mean([(scores[i] >= 0.5) == t for i, _, t in rows if i >= 3400]) > 0.9
    assert min(r.score for r in toxicity(docs, train(known, known.where("toxic = 1"))).collect()) > 0.5
    assert toxicity(docs.limit(0), np.append(np.zeros(1 << 18), 0.0)).count() == 0
