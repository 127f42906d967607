"""Encode and decode text with a byte-level BPE vocabulary, without a shuffle.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training code memory-maps.
Results match the tokenizers library for the same file: no extra tokens are added, and special tokens in the text
are encoded as such and preserved when decoding. Null texts and id lists are treated as empty, and nothing is
truncated. Each input row produces one output row, regardless of its id or any duplicates. Other columns are
passed through, except those that share a name with an output column, which are overwritten.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import pre_tokenizers

from sitetally.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
    split_batches,
    expand_ranges,
)
from sitetally.llm.corpus import sanitize_text
from sitetally.llm.vocabulary import Vocabulary

# Byte-level BPE pre-tokenization: English contractions, runs of letters, digits or symbols with an optional
# leading space, and whitespace.
_WORD_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ASCII_WORD_PATTERN = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?\d+| ?[^\sA-Za-z\d]+|\s+(?!\S)|\s+", re.ASCII
)
_SLICE_BYTES = 1 << 21


def get_vocabulary_path(filename: str = "byte_bpe_50k.json") -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode(
    docs: DataFrame, path: str | None = None, round_trip: bool = False
) -> DataFrame:
    """Tokenize documents, replacing ``text`` with ``n_tokens`` and ``token_ids``.

    If ``round_trip`` is set, also decode the ids into a ``decoded`` column in the same pass.
    """
    vocabulary = Vocabulary(path or get_vocabulary_path())
    output_ddl = "n_tokens long, token_ids binary" + (
        ", decoded string" if round_trip else ""
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        tokens, offsets = _encode(texts.to_pylist(), vocabulary)
        packed = to_binary_array(tokens.astype("<u4").view(np.uint8), offsets * 4)
        return [
            pa.array(np.diff(offsets)),
            packed,
            *([_decode(packed, vocabulary)] if round_trip else []),
        ]

    return _replace_column(
        docs.withColumn("text", sanitize_text()), "text", output_ddl, encode_batch
    )


def decode(df: DataFrame, path: str | None = None) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
    vocabulary = Vocabulary(path or get_vocabulary_path())
    df = df.withColumn("token_ids", F.coalesce("token_ids", F.lit(b"")))
    return _replace_column(
        df, "token_ids", "text string", lambda packed: [_decode(packed, vocabulary)]
    )


def _replace_column(
    df: DataFrame, column: str, output_ddl: str, convert: Callable[[pa.Array], list]
) -> DataFrame:
    """Replace ``column`` with the columns in ``output_ddl`` by applying ``convert`` to each batch.

    Passthrough columns get temporary positional names because Spark cannot pass every column name to Python.
    """
    new_fields = StructType.fromDDL(output_ddl)
    passthrough_cols = df.drop(column, *new_fields.names).columns
    aliases = [f"kept{index}" for index in range(len(passthrough_cols))]
    df = df.select(
        column, *(f"`{name.replace('`', '``')}`" for name in passthrough_cols)
    ).toDF(column, *aliases)

    def convert_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column, _SLICE_BYTES):
            yield pa.record_batch(
                [*batch.columns[1:], *convert(batch[column])],
                [*aliases, *new_fields.names],
            )

    return df.mapInArrow(
        convert_batches, StructType([*df.schema[1:], *new_fields])
    ).toDF(*passthrough_cols, *new_fields.names)


def _encode(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and per-text offsets. Each distinct word is encoded once."""
    special_pattern = (
        "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        or "(?!)"
    )
    split_texts = list(map(regex.compile(f"({special_pattern})").split, texts))
    segments = [
        _pretokenize(segment) for parts in split_texts for segment in parts[::2]
    ]
    terminators = np.array(
        [
            token
            for parts in split_texts
            for token in (*map(vocabulary.special.get, parts[1::2]), -1)
        ]
    )

    words = pa.array(
        list(chain.from_iterable(segments)), pa.string()
    ).dictionary_encode()
    word_tokens, word_offsets = vocabulary.encode(words.dictionary)
    word_ids = words.indices.to_numpy()
    counts = np.diff(word_offsets)[word_ids]
    ends = counts_to_offsets(counts)[np.cumsum([len(segment) for segment in segments])]

    is_special = terminators >= 0
    tokens = np.insert(
        word_tokens[expand_ranges(word_offsets[word_ids], counts)],
        ends[is_special],
        terminators[is_special],
    )
    return tokens, np.append(0, (ends + np.cumsum(is_special))[~is_special])


def _pretokenize(text: str) -> list[str]:
    """Split text into words for BPE encoding.

    Regex engines disagree on recently added Unicode characters, so text containing them falls back to the
    tokenizers library's pre-tokenizer.
    """
    if text.isascii():
        return _ASCII_WORD_PATTERN.findall(text)
    if "Cn" not in map(unicodedata.category, set(text)):
        return _WORD_PATTERN.findall(text)
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return [
        text[start:stop] for _, (start, stop) in pre_tokenizer.pre_tokenize_str(text)
    ]


def _decode(packed: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    id_bytes, offsets = flatten_bytes(packed)
    if (offsets % 4).any():
        raise ValueError("token_ids must hold four bytes for each token")
    data, offsets = vocabulary.decode(id_bytes.view("<u4"), offsets // 4)
    return pa.array(
        [
            str(data[start:stop], "utf-8", "replace")
            for start, stop in pairwise(offsets)
        ],
        pa.string(),
    )
