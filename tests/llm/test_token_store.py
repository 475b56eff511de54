import os
import random

import numpy as np
import pytest

from ledgerlake.llm.scratch import shared_folder
from ledgerlake.llm.token_store import from_levels, read_documents, read_tokens, to_levels, token_at, write_tokens
from ledgerlake.llm.tokenizer_files import read_tokenizer


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_token_is_reached_without_decoding_the_others():
    rng = np.random.default_rng(5)
    for n in (0, 1, 511, 512, 513, 3000):
        ids = rng.choice([3, 255, 256, 50256, 70000, 1 << 24], n).astype(np.uint32)
        levels = to_levels(ids)
        assert from_levels(levels).tolist() == ids.tolist()
        assert [token_at(levels, i) for i in range(n)] == ids.tolist()


def test_files_hold_the_library_ids_in_order(spark, data_dir, path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    texts = [None, "", " ", "a  b 　 c", "x  y\n\n z \r\n", "tail  ", "<|endoftext|> q<|endoftext|>", "é à  日 本 🙂 🙂", "   a", "don't  I'll", "\x1c \x85 a"]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("text").collect()]
    rng = random.Random(2)
    texts += ["".join(rng.choice("ab   \n1é'.") for _ in range(80)) for _ in range(80)]
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, 9) for i, t in zip(ids, texts)], "doc_id long, text string, start int").repartition(4)
    folder = shared_folder(spark)
    write_tokens(docs, read_tokenizer(path), folder, shard_tokens=5000, partitions=3)
    got = sorted((r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in read_documents(spark, folder).collect())
    want, start = [], 0
    for i, t in sorted(zip(ids, texts)):
        tokens = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(tokens), tokens))
        start += len(tokens)
    assert got == want
    asked = [(i, rng.randrange(n)) for i, _, n, _ in want] + [(want[0][0], 10**6), (want[0][0], None)]
    found = {(r.doc_id, r.place): r.token for r in read_tokens(spark, folder, spark.createDataFrame(asked, "doc_id long, place int")).collect()}
    tokens = {i: t for i, _, _, t in want}
    assert found == {(i, p): tokens[i][p] if p is not None and p < len(tokens[i]) else None for i, p in asked}


def test_repeated_ids_missing_ids_and_no_rows(spark, path):
    spec = read_tokenizer(path)
    docs = spark.createDataFrame([(None, "b"), (1, "one"), (1, "one"), (0, None)], "doc_id long, text string")
    write_tokens(docs, spec, folder := shared_folder(spark))
    assert sorted(((r.doc_id, r.start) for r in read_documents(spark, folder).collect()), key=lambda x: x[1]) == [(None, 0), (0, 2), (1, 3), (1, 5)]
    write_tokens(docs.limit(0), spec, folder := shared_folder(spark))
    assert read_documents(spark, folder).count() == 0
