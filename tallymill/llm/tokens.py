"""Tokenize text and count tokens with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.filesystem import PathLike
from tallymill.functions.columns import ColumnOrName
from tallymill.llm.arrays import counts_to_offsets
from tallymill.llm.batches import as_bytes, concat_text_bytes, iter_text_blocks

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Splits text into pre-tokens; BPE merges never cross their boundaries.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer's regex engine overflows its stack on whitespace runs much longer than this.
_MAX_WHITESPACE_RUN = 1 << 16
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_BYTES = 64
_BLOCK_BYTES = 8 << 20


def read_ranks(vocab_path: PathLike | None = None) -> dict[bytes, int]:
    """Read a `.tiktoken` file, defaulting to the multilingual vocabulary in `TOKENIZER_DIR`."""
    path = Path(vocab_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    lines = map(bytes.split, path.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def token_ids(text: ColumnOrName, vocab_path: PathLike | None = None) -> Column:
    """Return the token IDs of `text`, or an empty array if it is null.

    The vocabulary is shipped to executors in the UDF closure. Whitespace runs longer than 65,536
    characters are encoded in chunks of that length.
    """
    ranks = read_ranks(vocab_path)

    @F.arrow_udf("array<int>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _build_encoder(ranks)
        for texts in map(as_bytes, batches):
            tokens = [np.array(encode(text.as_py()), np.int32) for text in texts]
            yield pa.array(tokens, pa.list_(pa.int32()))

    return tokenize(text)


def token_count(text: ColumnOrName, vocab_path: PathLike | None = None) -> Column:
    """Return the length of `token_ids`, computed faster by encoding each distinct word once."""
    ranks = read_ranks(vocab_path)

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _build_encoder(ranks)

        def count_uncached(word: bytes) -> int:
            return len(encode(word))

        count_cached = lru_cache(_WORD_CACHE_SIZE)(count_uncached)
        for texts in batches:
            blocks = (texts[block] for block in iter_text_blocks(texts, _BLOCK_BYTES))
            counts = [
                _count_tokens_by_word(block, count_cached, count_uncached)
                for block in blocks
            ]
            yield pa.array(np.concatenate(counts))

    return count_tokens(text)


def _build_encoder(ranks: dict[bytes, int]) -> Callable[[bytes], list[int]]:
    encoding = tiktoken.Encoding(
        "vocabulary",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def encode(content: bytes) -> list[int]:
        text = content.decode(errors="replace")
        if len(text) <= _MAX_WHITESPACE_RUN:
            return encoding.encode_ordinary(text)
        runs = re.finditer(r"\s{64,}", text)
        splits = [
            pos for run in runs for pos in range(*run.span(), _MAX_WHITESPACE_RUN)[1:]
        ]
        chunks = (text[start:end] for start, end in pairwise([0, *splits, len(text)]))
        return [token for chunk in chunks for token in encoding.encode_ordinary(chunk)]

    return encode


def _count_tokens_by_word(
    texts: pa.Array,
    count_cached: Callable[[bytes], int],
    count_uncached: Callable[[bytes], int],
) -> np.ndarray:
    """Sum the per-word token counts for each text.

    A space next to a visible ASCII character always starts a pre-token, so splitting there is safe.
    """
    data, offsets = concat_text_bytes(texts)
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_word_start[offsets - 1] = False
    is_word_start[offsets] = True
    bounds = np.flatnonzero(is_word_start)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    words = pc.dictionary_encode(
        pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    )
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    counts = [
        (
            count_cached(word)
            if len(word) <= _MAX_CACHED_WORD_BYTES
            else count_uncached(word)
        )
        for word in distinct_words
    ]
    cumulative_counts = counts_to_offsets(
        np.array(counts, np.int64)[words.indices.to_numpy()]
    )
    return np.diff(cumulative_counts[np.searchsorted(bounds, offsets)])
