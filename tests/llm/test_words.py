from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dinertrail.llm.batches import split_by_text_size
from dinertrail.llm.tokenizing import BatchEncoder
from dinertrail.llm.words import split_words
from tests.llm.texts import ascii_lower, make_random_text, tokenizer_path

_FRAGMENTS = [
    *" \n\t\r\x00\x85\u00a0\u3000aAbé©😀'1.",
    "  ",
    "'s",
    "abcdefgh",
    "abcdefghi",
    "<|endoftext|>",
    " the",
]
_TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=8,
)


@settings(deadline=None, database=None, max_examples=200)
@given(_TEXTS, st.integers(1, 5))
def test_hashes_match_iff_ngrams_match(texts, ngram_size):
    expected = [re.findall(r"[^ \n]+", ascii_lower(text)) for text in texts]
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], b" \n")
    assert words.counts.tolist() == list(map(len, expected))
    ngrams = [
        tuple(doc_words[start : start + ngram_size])
        for doc_words in expected
        for start in range(len(doc_words))
    ]
    hashes = words.grams(ngram_size).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_full_text_tokenization(name):
    encoder = BatchEncoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))

    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert encoded.lengths().tolist() == list(map(len, expected))
        assert [
            encoded.gather(i, i + 1).tolist() for i in range(len(texts))
        ] == expected

    assert_matches_tokenizer([make_random_text(0, 60_000), "x" * 5000, None])
    settings(deadline=None, database=None, max_examples=300)(
        given(_TEXTS)(assert_matches_tokenizer)
    )()


def test_split_by_text_size_preserves_all_rows():
    texts = ["a" * 10, None, "b" * 100, "", "c" * 7, "d" * 7, "e"]
    batches = [
        pa.record_batch({"text": pa.array(batch_texts, pa.string())})
        for batch_texts in (texts, [])
    ]
    slices = [batch["text"].to_pylist() for batch in split_by_text_size(batches, 12)]
    assert len(slices) > 1 and sum(slices, []) == texts
