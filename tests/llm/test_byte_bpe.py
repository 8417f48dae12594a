"""Ids equal those of the tiktoken library, and decoding gives the bytes back."""

import hashlib
import os
import random

import pytest
import tiktoken

from ledgerlens.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_documents_equal_the_library(corpus, reference):
    texts = {r.doc_id: r.text or "" for r in corpus.collect()}
    rows = byte_bpe.encode_documents(corpus, with_ids=True).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = reference.encode_ordinary(texts[r.doc_id])
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


@pytest.mark.parametrize("text", [" ", "  ", "a\n b", "a \n  b\t c", " lead", "trail ", "it's we'll '", "a  b", "\n\n\nx", "aaaaaaaaaaaaaaaaab" * 400, "a   b", "x\r\n y", "½ ² 3.14", "<|endoftext|>"])
def test_white_space_and_long_words(text, ranks, reference):
    bpe = byte_bpe.ByteBPE(ranks)
    ids = bpe.encode_texts(["other words", text, text])[1]
    assert list(map(int, ids.split())) == reference.encode_ordinary(text)
    assert bpe.decode(ids) == text.encode()


def test_words_end_where_no_match_crosses(ranks, reference):
    """The texts are invented, of characters that the split pattern treats differently."""
    r = random.Random(0)
    parts = ["a", "Zz", "the", "'s", "'", "'ll", "é", "à", "中", "½", "1", ".", ",", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u205f", "\u3000", "\u200b", "😀", "\0", "\u0301"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 12))) for _ in range(20_000)]
    for text, ids in zip(texts, byte_bpe.ByteBPE(ranks).encode_texts(texts), strict=True):
        assert list(map(int, ids.split())) == reference.encode_ordinary(text), text


def test_each_different_word_is_split_once(ranks):
    bpe, seen = byte_bpe.ByteBPE(ranks), []
    split = bpe._split
    bpe._split = lambda text: seen.append(text) or split(text)
    bpe.encode_texts(["some  words,\n and more words, " * 500] * 2)
    assert sum(map(len, seen)) < 100


def test_no_documents(no_documents):
    assert byte_bpe.encode_documents(no_documents).count() == 0
