import re
from collections import Counter

from ledgerlake.llm.line_quality import cleaned_documents, line_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    w = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    marked = {j for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
    failed = len(w) < 10 or 100 * len(marked) > 20 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(marked), failed


# Made up for the tests: pages with menus, shouting and stock phrases.
PROSE = "The council met on Monday, and the members agreed to open the old bridge again before the winter."
TEXTS = [
    None, "", "\n\n", PROSE, f"Home | News | Sport | Contact\n{PROSE}\nAll rights reserved.", "Home | News | Sport\nMore | Less | None | Some | All | Few\nshort line here",
    "BUY!! NOW!! THE!! BEST!! OFFER!! IN!! TOWN!! FOR!! YOU!! ONLY!! TODAY!!", f"{PROSE}\n" * 3, "é ü\x0bñ " * 30, "one two three four five " * 40, " \r\n a\n a\r\n a\n",
]


def test_counts_equal_brute_force(spark, data_dir):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean").repartition(3)
    got = {r.doc_id: r for r in line_quality(docs).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute(t), t
        assert not (r.kept and r.base_failed)


def test_failing_lines_go_and_poor_documents_with_them(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.text for r in cleaned_documents(docs).collect()}
    assert got[3] == PROSE
    assert got[4] == PROSE
    assert not {0, 1, 2, 5, 6, 7, 9} & set(got)
    assert cleaned_documents(docs.limit(0)).count() == 0


def test_a_stock_phrase_does_not_fail_a_long_line(spark):
    # Made up for the test: an article in one line, and a footer.
    words = " ".join(f"word{i}" for i in range(300))
    article = f"{PROSE} The album was released under the title of its first song. {words}"
    docs = spark.createDataFrame([(0, article), (1, f"{article}\nBy using this site you agree to our terms of use and privacy policy.")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in cleaned_documents(docs).collect()} == {0: article, 1: article}


def test_labelled_good_documents_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/../sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/../sf0.01/labels.parquet")
    judged = line_quality(docs).where("not base_failed").join(labels, "doc_id").selectExpr("quality", "int(kept) as kept").groupBy("quality").avg("kept").collect()
    share = {r.quality: r["avg(kept)"] for r in judged}
    assert share[1] > 0.98 and share[0] < 0.1, share
