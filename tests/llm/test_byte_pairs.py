"""Exact byte-level BPE: the same ids as the public library, and back to the same bytes."""

import os
import random

import pytest

from txnrisk.llm import byte_pairs

FILES = ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library(path):
    import tiktoken

    ranks = {token: i for i, token in enumerate(byte_pairs.read_ranks(path))}
    return tiktoken.Encoding("own", pat_str=byte_pairs.PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


@pytest.mark.parametrize("name", FILES)
def test_tokens_are_exact_merges(spark, name):
    rand = random.Random(name)
    alphabets = ["ab", "aeinst", "abcdefghijklmnopqrstuvwxyz", "éèüößаеиnst", "中文字 a", "  \n\t ", "=-*#'", "0123456789", "don't I'll We'VE "]
    texts = ["".join(rand.choices(rand.choice(alphabets), k=rand.randint(1, 300))) for _ in range(400)]
    texts += ["", None, "<|endoftext|> is text", "a" * 50_000, "ab " * 40_000 + " ", " " * 20_000, "".join(rand.choices(alphabets[2], k=30_000)), "\U0001f600\x00"]
    rows = spark.createDataFrame([(i, text, "x", [1]) for i, text in enumerate(texts + texts[:3])], "doc_id long, text string, decoded string, token_ids array<int>")
    exact = library(path_of(name))
    for part_chars in (byte_pairs.PART_CHARS, 50):
        found = byte_pairs.decode(byte_pairs.encode(rows, path_of(name), part_chars), path_of(name)).collect()
        assert len(found) == len(texts) + 3
        for row in found:
            text = (texts + texts[:3])[row["doc_id"]] or ""
            assert row["token_ids"] == exact(text)
            assert bytes(row["decoded"]) == text.encode()


def test_no_documents_and_no_tokens(spark):
    path = path_of(FILES[0])
    assert byte_pairs.encode(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
    row = byte_pairs.decode(spark.createDataFrame([(None, None)], "doc_id long, token_ids array<int>"), path).first()
    assert (row["doc_id"], row["token_ids"], bytes(row["decoded"])) == (None, None, b"")
