"""Tokenization with a pretrained byte-level BPE vocabulary."""

import base64
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from playtally.functions.columns import ColumnLike
from playtally.llm.columns import to_valid_utf8

# GPT-2-style pre-tokenization pattern, applied before BPE merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN always splits before a word's leading space, so the text between such spaces can be encoded independently.
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")
_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 40
# BPE merging takes quadratic time in the word length.
_MAX_MERGE_LENGTH = 4096


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a BPE rank file, with one base64 token and its id per line. The next free id is end-of-text."""

    ranks: bytes

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file, which only needs to exist on the driver."""
        return cls(Path(path).read_bytes())

    @property
    def end_of_text(self) -> int:
        return len(self.ranks.split()) // 2

    @property
    def id_type(self) -> np.dtype:
        """The storage dtype for token ids: little-endian uint16 if they all fit, otherwise uint32."""
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        return tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


def token_ids(spark: SparkSession, text: ColumnLike, vocabulary: Vocabulary) -> Column:
    """Return the token ids of the full text followed by `end_of_text`, packed into a binary value as `id_type`.

    Null text is treated as empty. Runs of thousands of characters without a space are encoded in chunks, which still
    decode to the original text.
    """
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def tokenize(texts: pa.Array) -> pa.Array:
        encoder = _get_word_encoder(broadcast_vocabulary.value)
        return pa.array([encoder.encode(text.as_py()) for text in texts], pa.binary())

    return tokenize(to_valid_utf8(text))


class _CachedWordEncoder(dict):
    """An encoder that caches the token ids of recent words, with their leading space, since most words recur."""

    def __init__(self, vocabulary: Vocabulary):
        self._encoding = vocabulary.encoding()
        self._id_type = vocabulary.id_type
        self._end = np.array([vocabulary.end_of_text], self._id_type).tobytes()

    def encode(self, text: str) -> bytes:
        first, *rest = (
            _SPACE_BEFORE_WORD.split(text)
            if _OTHER_SPACE.search(text)
            else text.split(" ")
        )
        return b"".join([self._merged(first), *map(self.__getitem__, rest), self._end])

    def __missing__(self, word: str) -> bytes:
        ids = self._merged(" " + word)
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _merged(self, text: str) -> bytes:
        if len(text) > _MAX_MERGE_LENGTH:
            chunks = (
                text[start : start + _MAX_MERGE_LENGTH]
                for start in range(0, len(text), _MAX_MERGE_LENGTH)
            )
            return b"".join(map(self._merged, chunks))
        return np.array(self._encoding.encode_ordinary(text), self._id_type).tobytes()


@lru_cache(maxsize=1)
def _get_word_encoder(vocabulary: Vocabulary) -> _CachedWordEncoder:
    return _CachedWordEncoder(vocabulary)
