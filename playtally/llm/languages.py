"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random +1/-1 vector. An n-gram is the product of its letters' vectors, each rotated by its
position, and a text is the sum of its n-grams. A language's prototype is the sum of its texts, so training takes one
pass and model size is independent of the alphabets. Signs are stored as bits, which makes their product an XOR.
"""

import hashlib
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull

from playtally.llm.arrays import to_record_batch
from playtally.llm.columns import to_valid_utf8, with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_SPACE_CODE_POINT = ord(" ")
_NGRAM_SIZE = 3
_CODE_POINT_BITS = 21
_NGRAMS_PER_CHUNK = 64
_TEXTS_PER_BUNDLE = 1000


@dataclass(frozen=True)
class TrigramEncoder:
    """Encodes a text's letter trigrams as an integer vector of length `dimension`, which must be a multiple of 8."""

    dimension: int = 2048
    seed: int = 0

    def grams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct trigram codes and their weights, or empty arrays if it has no letters.

        Case is ignored, and characters between words collapse to one space. Weights grow logarithmically with the
        count so that a frequently repeated word does not dominate.
        """
        points = np.frombuffer(
            unicodedata.normalize("NFC", f" {text} ".lower()).encode("utf-32-le"),
            np.uint32,
        )
        categories = _unicode_categories()[points]
        if not (categories == ord("L")).any():
            return np.empty(0, np.int64), np.empty(0, np.int32)
        in_word = (categories == ord("L")) | (categories == ord("M"))
        letters = np.where(in_word, points, _SPACE_CODE_POINT)[
            in_word | np.append(True, in_word[:-1])
        ].astype(np.int64)
        num_ngrams = len(letters) - _NGRAM_SIZE + 1
        codes = sum(
            letters[pos : pos + num_ngrams] << (_CODE_POINT_BITS * pos)
            for pos in range(_NGRAM_SIZE)
        )
        codes, counts = np.unique(codes, return_counts=True)
        return codes, np.frexp(counts)[1]

    def bundle(self, codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the trigram vectors."""
        points = codes >> (_CODE_POINT_BITS * np.arange(_NGRAM_SIZE)[:, None]) & (
            (1 << _CODE_POINT_BITS) - 1
        )
        alphabet, letter_indices = np.unique(points, return_inverse=True)
        packed_bits = b"".join(
            _letter_bits(point, self.dimension, self.seed)
            for point in alphabet.tolist()
        )
        vectors = np.frombuffer(packed_bits, np.uint8).reshape(
            len(alphabet), self.dimension // 8
        )
        rotated = np.stack(
            [np.roll(vectors, pos, axis=1) for pos in range(_NGRAM_SIZE)]
        )
        negative_weights = np.zeros(self.dimension)
        for offset in range(0, len(codes), _NGRAMS_PER_CHUNK):
            chunk = slice(offset, offset + _NGRAMS_PER_CHUNK)
            ngram_bits = np.bitwise_xor.reduce(
                rotated[np.arange(_NGRAM_SIZE)[:, None], letter_indices[:, chunk]]
            )
            negative_weights += weights[chunk].astype(np.float32) @ np.unpackbits(
                ngram_bits, axis=1
            ).astype(np.float32)
        return (weights.sum() - 2 * negative_weights).astype(np.int64)


@cache
def _unicode_categories() -> np.ndarray:
    """Build a lookup table from each code point to the first letter of its Unicode category."""
    categories = "".join(
        unicodedata.category(chr(point))[0] for point in range(sys.maxunicode + 1)
    )
    return np.frombuffer(categories.encode(), np.uint8)


@lru_cache(maxsize=1 << 15)
def _letter_bits(point: int, dimension: int, seed: int) -> bytes:
    return hashlib.shake_128(f"{seed}:{point}".encode()).digest(dimension // 8)


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages in alphabetical order, each with an L2-normalized prototype vector."""

    languages: list[str]
    prototypes: np.ndarray
    encoder: TrigramEncoder

    def identify(self, text: str) -> tuple[str, float]:
        codes, weights = self.encoder.grams(text)
        if not len(codes) or not self.languages:
            return UNDETERMINED, 0.0
        similarities = self.prototypes @ _l2_normalize(
            self.encoder.bundle(codes, weights)
        )
        return self.languages[similarities.argmax()], float(
            similarities.max().clip(0, 1)
        )


def fit_language_profiles(
    docs: DataFrame,
    encoder: TrigramEncoder | None = None,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Fit one prototype per `lang` by encoding the full `text` of each row and summing the vectors.

    Rows with no language or no letters are ignored, and duplicate rows are counted each time. To bound the model
    size, raises ValueError if there are more than `max_languages` distinct labels.
    """
    encoder = encoder or TrigramEncoder()
    labelled = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), to_valid_utf8().alias("text")
    )
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"There are more than {max_languages} language labels")
    partial_sums = labelled.mapInArrow(
        partial(_sum_language_vectors, encoder), "lang string, place int, total bigint"
    )
    totals = (
        partial_sums.groupBy("lang", "place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    totals = totals.sort_by([("lang", "ascending"), ("place", "ascending")])
    prototypes = _l2_normalize(
        totals["total"].to_numpy().reshape(-1, encoder.dimension)
    )
    return LanguageProfiles(totals["lang"].unique().to_pylist(), prototypes, encoder)


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, the language whose prototype is nearest to the full text, and its cosine similarity `score`.

    Negative similarities are clipped to 0, and ties go to the first language. Text that is null or has no letters
    gets `und` with score 0, as does all text if the profiles are empty. Rows are scored independently, so duplicates
    get the same result and empty input gives empty output. Existing `lang_pred` and `score` columns are overwritten;
    other columns are preserved.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    @arrow_udf("lang_pred string, score double")
    def identify_language(texts: pa.Array) -> pa.Array:
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        return pa.array(
            [broadcast_profiles.value.identify(text.as_py()) for text in texts],
            result_type,
        )

    return with_struct_fields(
        docs, identify_language(to_valid_utf8()), "lang_pred", "score"
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1)


def _sum_language_vectors(
    encoder: TrigramEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial vector sums per language.

    Bundling is linear, so trigram weights are aggregated across many texts and each distinct trigram is encoded once.
    """
    totals = {}
    for batch in batches:
        for offset in range(0, len(batch), _TEXTS_PER_BUNDLE):
            ngrams_by_lang = {}
            for row in batch[offset : offset + _TEXTS_PER_BUNDLE].to_pylist():
                ngrams_by_lang.setdefault(row["lang"], []).append(
                    encoder.grams(row["text"])
                )
            for lang, ngrams in ngrams_by_lang.items():
                codes, weights = map(np.concatenate, zip(*ngrams, strict=True))
                if len(codes):
                    codes, inverse = np.unique(codes, return_inverse=True)
                    totals[lang] = totals.get(lang, 0) + encoder.bundle(
                        codes, np.bincount(inverse, weights)
                    )
    for lang, total in totals.items():
        yield to_record_batch(
            lang=[lang] * len(total),
            place=np.arange(len(total), dtype=np.int32),
            total=total,
        )
