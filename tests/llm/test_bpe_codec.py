import os
import random

import numpy as np
import pytest

from ledgerlake.llm.bpe_codec import decode, encode
from ledgerlake.llm.tokenizer_files import read_tokenizer

ODD = [None, "", "  \n", "a", "aaaa aaaaaaa AAAA", "Don't we'll <|endoftext|>x<|startoftext|> <|endoftext|>", "ΣΑΣ İstanbul é  x y", "日本語 текст 🙂🙂 \x00\x1c q", "12345 !!!??? $$$", "<|endoftext|", "ab" * 5000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_text_equal_the_library(spark, data_dir, path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    texts = ODD + [r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("text").collect()]
    rng = random.Random(1)
    texts += ["".join(rng.choice("abeiou '’\n\tÉß") for _ in range(200)) for _ in range(50)]
    docs = spark.createDataFrame([(i, t, b"", 0) for i, t in enumerate(texts)], "doc_id long, text string, ids binary, n_tokens int").repartition(3)
    spec = read_tokenizer(path)
    got = {r.doc_id: r for r in decode(encode(docs, spec), spec).collect()}
    assert {r.doc_id: r for r in encode(docs, spec, decoded=True).collect()} == got
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        want = library.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == want, t
        assert got[i].n_tokens == len(want)
        assert got[i].decoded == library.decode(want, skip_special_tokens=False)


def test_repeated_rows_and_an_empty_table(spark, path):
    spec = read_tokenizer(path)
    docs = spark.createDataFrame([(None, "one"), (1, "one"), (1, "one")], "doc_id long, text string")
    assert encode(docs, spec).count() == 3
    assert decode(encode(docs.limit(0), spec), spec).count() == 0
