"""Token ids, counts and packing against the tokenizer libraries themselves."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starsight.llm import byte_bpe, packing, token_counts
from tests.llm.conftest import ODD_TEXTS

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS, WORDS, BYTES = (os.path.join(FOLDER, f) for f in (
    "byte_bpe_50k.tiktoken", "word_bpe_49k.json", "byte_bpe_50k.json"))


def random_texts(count=5000):
    rng = np.random.default_rng(3)
    parts = [" ", " ", "\n", "\t", "a", "the", "ing", "'s", "é", "é", "漢", "7", "!", "😀",
             " ", " ", "\x1e", "Σ", "<|endoftext|>"]
    return ["".join(rng.choice(parts, rng.integers(0, 30))) for _ in range(count)]


def test_byte_ids_equal_the_library():
    ranks = byte_bpe.read_ranks(RANKS)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    texts = random_texts() + [t or "" for t in ODD_TEXTS]
    encoder = byte_bpe.Encoder(ranks)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
        assert encoder.decode([ids])[0].as_py() == text.encode()


def test_merge_that_opens_a_lower_merge():
    # Made-up ranks: merging "b"+"c" opens "a"+"bc", which ranks lower than the merge itself.
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"abc": 3, b"bc": 4, b"cb": 5}
    library = tiktoken.Encoding("test", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.Encoder(ranks, r"\S+")
    texts = ["abcbc", "bcabcb", "cbcbcabc", "abcabc"]
    assert [x.tolist() for x in encoder.encode(texts)] == [library.encode(t) for t in texts]


@pytest.mark.parametrize("chunk", [5, 1 << 18])
def test_counts_equal_the_library(chunk):
    counter = token_counts.TokenCounter(open(WORDS, encoding="utf-8").read())
    texts = random_texts() + [t or "" for t in ODD_TEXTS]
    expected = Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)
    assert [counter.count_text(t, chunk) for t in texts] == [len(e.ids) for e in expected]


def test_odd_rows(odd_docs, no_docs):
    counts = {r.doc_id: r for r in token_counts.count_tokens(odd_docs, WORDS).collect()}
    encoded = {r.doc_id: r for r in byte_bpe.encode_documents(odd_docs, RANKS).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert counts[i].n_bytes == len((text or "").encode())
        assert bytes(encoded[i].decoded) == (text or "").encode()
    assert token_counts.count_tokens(no_docs, WORDS).count() == 0
    assert byte_bpe.encode_documents(no_docs, RANKS).count() == 0


def test_packing_places_every_id_once(spark, odd_docs, no_docs, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    rows = packing.pack_documents(odd_docs, BYTES, capacity=100, with_ids=True).collect()
    library = Tokenizer.from_file(BYTES)
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for i, text in enumerate(ODD_TEXTS):
        pieces = sorted(docs[i], key=lambda r: r.piece)
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        if i != 1:  # that row is there twice
            assert [x for r in pieces for x in r.ids] == ids
            assert all(r.length == 100 for r in pieces[1:])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert packing.pack_documents(no_docs, BYTES).count() == 0


def test_plan_is_close_to_the_least_number_of_sequences():
    rng = np.random.default_rng(0)
    histogram = Counter(rng.integers(1, 1025, 50_000).tolist())
    plan = packing.plan_sequences(histogram, 1024)
    placed = Counter()
    for pattern, times in plan:
        assert sum(n * k for n, k in pattern) <= 1024
        for n, k in pattern:
            placed[n] += k * times
    assert placed == histogram
    least = sum(n * k for n, k in histogram.items()) / 1024
    assert sum(times for _, times in plan) <= 1.005 * least + 1


def test_plan_of_no_pieces_and_of_full_pieces():
    assert packing.plan_sequences({}, 1024) == []
    assert packing.plan_sequences({1024: 7}, 1024) == [(((1024, 1),), 7)]


def test_pieces_are_numbered_within_their_length(spark):
    pieces = spark.range(5000).select("id", (F.col("id") % 7 % 3).alias("length"))
    numbered, histogram = packing.number_pieces(pieces, ["id"], least=300)
    found = defaultdict(list)
    for row in numbered.collect():
        found[row.length].append(row.number)
    assert {n: len(numbers) for n, numbers in found.items()} == histogram
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in found.values())


def test_long_white_space():
    """Blanks and line ends beyond what a backtracking pattern search can take."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as definition:
        tokenizer = packing.Tokenizer(definition.read())
    library = Tokenizer.from_file(path)
    for text in (" " * 2_000_000 + "a", "b" + "\n" * 2_000_000 + "c", "d" + " " * 9_999 + "e"):
        assert tokenizer.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_in_use_stay_known(monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHE_ENTRIES", 40)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(path))
    whole = encoder.encode(["common words"])[0].tolist()
    for i in range(30):
        found = encoder.encode([f"common words q{i}x z{i}y k{i}w"])[0]
        assert found.tolist()[:len(whole)] == whole
        assert encoder.decode([found])[0].as_py().decode() == f"common words q{i}x z{i}y k{i}w"
        assert " words" in encoder.known and len(encoder.known) < 60
