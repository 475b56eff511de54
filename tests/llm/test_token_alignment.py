import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from ledgerlake.llm.token_alignment import document_links, link_index, pair_counts
from ledgerlake.llm.tokenizer_files import byte_characters, read_tokenizer

ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b \n c\n", "x ▁ y", "<|endoftext|> <s>", "日本語 текст 🙂🙂 naïve  é", "a　 b", "\x00 \x1c q", "12345 !!! ??? don't", "the the the the", "ab" * 3000, "the the the the"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        return read_tokenizer(os.path.join(folder, "byte_bpe_50k.json")), f.read()


def ends(tokens):
    total, out = 0, []
    for t in tokens:
        total += len(t)
        out.append(total)
    return out


def aligned(text, left, right):
    """Groups and linked pairs of one text, straight from the libraries."""
    whole = b" " + (text or "").encode()
    a, b = left.encode(whole.decode(), add_special_tokens=False).ids, right.encode(text or "")
    byte = {c: i for i, c in enumerate(byte_characters())}
    bytes_a = [bytes(byte[c] for c in left.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return 0, 0, "", []
    end_a, end_b = ends(bytes_a), ends(bytes_b)
    groups, links, i, j = [], [], 0, 0
    for end in sorted({*end_a} & {*end_b}):
        k, m = end_a.index(end) + 1, end_b.index(end) + 1
        groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
        links.append((a[k - 1], b[m - 1]))
        i, j = k, m
    return len(a), len(b), ";".join(groups), links


def test_alignment_equals_the_libraries(spark, data_dir, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    left, right = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    left.encode_special_tokens = True
    rng = random.Random(2)
    texts = ODD + [r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("text").limit(60).collect()]
    texts += ["".join(rng.choice("ab ei'\n\tÉ .▁"[: 13 if i % 5 else 14]) for _ in range(80)) for i in range(60)]
    want = [aligned(t, left, right) for t in texts]
    count = Counter(pair for *_, links in want for pair in links)
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    index = link_index(docs, *files).cache()
    pairs = pair_counts(index, files[1])
    assert {(r.a, r.b): (r.links, r.docs) for r in pairs.collect()} == {p: (n, sum(p in links for *_, links in want)) for p, n in count.items()}
    got = {r.id: r for r in document_links(index, pairs, files[1]).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(want):
        digest = hashlib.sha256(groups.encode()).hexdigest() if links else ""
        assert tuple(got[i]) == (i, n_a, n_b, len(links), len(links), sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links), digest), texts[i]


def test_an_empty_table(spark, files):
    index = link_index(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert document_links(index, pair_counts(index, files[1]), files[1]).count() == 0
