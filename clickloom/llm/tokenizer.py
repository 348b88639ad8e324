"""Tokenize text with a published byte-level BPE vocabulary."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    BatchIterator,
    chunk_batches,
    lengths_to_offsets,
    pack_binary,
    ranges,
    unpack_binary,
)
from clickloom.llm.corpus import doc_id, text_or_empty

# The pre-tokenization regex used by the byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Limits the size of the vocabulary broadcast.
MAX_VOCABULARY_BYTES = 64 << 20

# Larger chunks contain more repeated words, which only need to be encoded once.
_CHUNK_BYTES = 8 << 20

# The final UTF-8 byte of every whitespace character.
_WHITESPACE_LAST_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, by default the multilingual one in TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a vocabulary, or set TOKENIZER_DIR to hold {DEFAULT_VOCABULARY}."
        )
    vocab_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if vocab_path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{vocab_path} is too large to be a vocabulary.")
    entries = (
        line.rpartition(b" ") for line in vocab_path.read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in entries}


def end_of_text(ranks: dict[bytes, int]) -> int:
    """Return the end-of-text token id, one past the highest id in the vocabulary."""
    return max(ranks.values()) + 1


def token_type(ranks: dict[bytes, int]) -> str:
    return "<u2" if end_of_text(ranks) < 2**16 else "<u4"


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that follow non-whitespace. No token crosses these boundaries."""
    space_indices = np.flatnonzero(data[1:] == ord(" ")) + 1
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[
        space_indices[~np.isin(data[space_indices - 1], _WHITESPACE_LAST_BYTES)]
    ] = True
    return is_word_start


class Encoder:
    """A batch encoder that matches tiktoken's output but encodes each distinct word only once."""

    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = build_encoding(ranks)
        self._ending = end_of_text(ranks)
        self._type = token_type(ranks)
        self._sizes = np.zeros(self._ending, np.int64)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for valid UTF-8 texts, appending end-of-text to each."""
        data, offsets = unpack_binary(texts)
        is_word_start = _word_starts(data)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = pack_binary(data, word_offsets).dictionary_encode()
        token_ids, token_offsets = self._encode_each(words.dictionary)
        word_ids = words.indices.to_numpy()
        token_counts = np.diff(token_offsets)[word_ids]
        offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(word_offsets, offsets)
        ]
        tokens = np.insert(
            token_ids[ranges(token_offsets[word_ids], token_counts)],
            offsets[1:],
            self._ending,
        )
        return tokens, offsets + np.arange(len(offsets))

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets. Adjacent words that can't merge share one call."""
        data, offsets = unpack_binary(words)
        segments = np.split(data, offsets[~_word_starts(data)[offsets]])
        token_ids = np.concatenate(
            [
                self._encoding.encode_to_numpy(str(segment, "utf-8"))
                for segment in segments
            ]
        )
        return token_ids.astype(self._type), np.searchsorted(
            lengths_to_offsets(self._sizes[token_ids]), offsets
        )


def tokenize(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return ``(doc_id, n_tokens, tokens)`` per row, with packed token ids ending in end-of-text.

    Bytes that aren't valid UTF-8 are encoded as the replacement character.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode_batches(batches: BatchIterator) -> BatchIterator:
        encoder = None
        for chunk in chunk_batches(batches, _CHUNK_BYTES, _CHUNK_BYTES):
            encoder = encoder or Encoder(broadcast_ranks.value)
            tokens, offsets = encoder.encode(chunk["text"])
            columns = {
                "n_tokens": np.diff(offsets),
                "tokens": pack_binary(tokens, offsets),
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    texts = docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
    return texts.mapInArrow(encode_batches, "doc_id long, n_tokens long, tokens binary")
