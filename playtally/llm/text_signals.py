"""Language-agnostic text quality signals: document-level character, word, line and repetition statistics."""

import math
import string
import zlib
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from playtally.functions.columns import ColumnLike
from playtally.llm.columns import text_or_empty

_SENTENCE_PUNCTUATION = ".,;:'\"()-?"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "sentence_marks": _SENTENCE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
    ),
}
_CLASS_OF_BYTE = np.array(
    [
        [chr(byte) in chars for chars in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
_NON_LETTER_BYTES = (string.punctuation + string.digits).encode()
# Smoothing terms added to denominators of the matching unit, so very short texts don't produce extreme ratios.
_PRIOR_BYTES = 40
_PRIOR_WORDS = 8
_PRIOR_LINES = 2

SIGNALS = (
    *_CHARACTER_CLASSES,
    "log_bytes",
    "word_length",
    "repeated_words",
    "commonest_word",
    "stutter",
    "words_without_letters",
    "repeated_lines",
    "open_lines",
    "compressibility",
)


def signals_column(text: ColumnLike = "text") -> Column:
    """Return the `SIGNALS` values as an array, or null if the text is null or has no words."""

    @arrow_udf("array<float>")
    def compute_batch_signals(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_signals(text.as_py()) for text in texts], pa.list_(pa.float32())
        )

    return compute_batch_signals(text_or_empty(text).cast("binary"))


def compute_signals(text: bytes) -> list[float] | None:
    if not (words := text.split()):
        return None
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_frequencies = Counter(words)
    byte_count = len(text) + _PRIOR_BYTES
    word_count = len(words) + _PRIOR_WORDS
    return [
        *(
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _CLASS_OF_BYTE
            / byte_count
        ).tolist(),
        math.log(len(text)),
        math.log(byte_count / word_count),
        (len(words) - len(word_frequencies)) / word_count,
        (max(word_frequencies.values()) - 1) / word_count,
        sum(map(eq, words, words[1:])) / word_count,
        (len(words) - len(text.translate(None, _NON_LETTER_BYTES).split()))
        / word_count,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / byte_count,
        sum(not line.endswith((b".", b"!", b"?", b'"')) for line in lines)
        / (len(lines) + _PRIOR_LINES),
        (len(text) - len(zlib.compress(text, 1))) / byte_count,
    ]
