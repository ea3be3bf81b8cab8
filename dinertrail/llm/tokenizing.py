"""Batch tokenization using a tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer never merges a word with the whitespace that follows it. Texts are therefore split at these
boundaries, each distinct word in a batch is encoded once, and the ids are gathered. This gives the same ids as encoding
the full texts at a fraction of the cost. Other tokenizers fall back to encoding the full texts.
"""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dinertrail.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    chunk_by_size,
    to_utf8_buffer,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Larger batches have a higher proportion of repeated words, so deduplication saves more work.
BATCH_BYTES = 40 << 20

_BYTES_PER_CALL = 1 << 18
_BYTES_PER_SEQUENCE = 1 << 10


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Send a tokenizer file to the executors: by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_file.read_text(encoding="utf-8"))


class EncodedBatch(NamedTuple):
    """Texts stored as dictionary-encoded fragments, each of which is tokenized once.

    Attributes:
        fragments: The fragment indices of all texts; text ``i`` starts at ``text_offsets[i]``.
        ids: The token ids of all distinct fragments; fragment ``j`` starts at ``id_offsets[j]``.
    """

    fragments: np.ndarray
    text_offsets: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(
            lengths_to_offsets(
                np.diff(self.id_offsets).astype(np.int32)[self.fragments]
            )[self.text_offsets]
        )

    def gather(self, start: int, end: int) -> np.ndarray:
        """Return the concatenated token ids of the texts in ``range(start, end)``."""
        fragments = self.fragments[self.text_offsets[start] : self.text_offsets[end]]
        start_offsets = self.id_offsets[fragments]
        return self.ids[
            concat_ranges(start_offsets, self.id_offsets[fragments + 1] - start_offsets)
        ]


class BatchEncoder:
    """Encodes texts without truncation, padding or added special tokens. Nulls are treated as empty strings."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode one batch."""
        data, offsets = to_utf8_buffer(texts)
        if self._token_bytes is None:
            ids, lengths = self._encode_between(data, offsets)
            return EncodedBatch(
                np.arange(len(texts)),
                np.arange(len(offsets)),
                ids,
                lengths_to_offsets(lengths),
            )

        word_offsets = _find_word_ends(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        ids, id_offsets = self._encode_words(*to_utf8_buffer(dict_encoded.dictionary))
        return EncodedBatch(
            dict_encoded.indices.to_numpy(),
            np.searchsorted(word_offsets, offsets),
            ids,
            id_offsets,
        )

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode adjacent words together where they cannot merge, then recover boundaries from token byte lengths."""
        may_merge = ~np.isin(offsets, _find_word_ends(data, offsets[:0]), kind="table")
        is_chunk_start = np.diff(offsets // _BYTES_PER_SEQUENCE, prepend=0) > 0
        ids, _ = self._encode_between(data, offsets[may_merge | is_chunk_start])
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_between(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        lengths = []

        def iter_token_ids() -> Iterator[list[int]]:
            for start, end in chunk_by_size(np.diff(offsets), _BYTES_PER_CALL):
                for encoding in self._tokenizer.encode_batch_fast(
                    texts[start:end].to_pylist(), add_special_tokens=False
                ):
                    lengths.append(len(encoding))
                    yield encoding.ids

        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return np.fromiter(
            itertools.chain.from_iterable(iter_token_ids()), "<u4"
        ), np.array(lengths, np.int64)


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added = config["added_tokens"]
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in added
        )
        or sum(len(token) == 1 for token in model["vocab"]) != 256
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int32)


def _find_word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``offsets`` plus the positions where a space or newline follows a known non-whitespace character."""
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[1:-1] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    # Lead bytes of two-byte UTF-8 characters from U+00C0 onward, such as accented, Greek and Cyrillic letters.
    is_boundary[2:-1] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_boundary[:-1] &= (data == ord(" ")) | (data == ord("\n"))
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
