"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random vector of +1 and -1. A trigram's vector *binds* those of its letters, each rotated by its
position, by multiplying them. A text's profile *bundles* the vectors of its distinct trigrams by adding them, and a
language's prototype does the same for its training texts. Vectors are stored as bits, so binding is an XOR.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from wishlake.llm.batches import iter_chunks, map_texts, lazy_per_task, utf8
from wishlake.llm.hashing import distinct
from wishlake.llm.rows import (
    assign_fold,
    filter_by_result,
    read_corpus,
    with_derived_columns,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
_CODE_BITS = 21
_SPACE = 0x20
_UNSEEN, _SEPARATOR, _MARK, _LETTER = range(4)
# Bits are summed as uint8, so this is the largest batch that cannot overflow.
_BUNDLE_ROWS = 255


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order, each with a unit-length prototype vector."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


class TrigramEncoder:
    """Extracts character trigrams and encodes them as vectors. A letter's vector depends only on its code point."""

    def __init__(self, dimensions: int):
        self._dimensions = dimensions
        self._kinds = np.zeros(0x110000, np.uint8)
        self._slots = np.full(0x110000, -1, np.int32)
        self._rotations = np.zeros((3, 0, dimensions // 8), np.uint8)

    def trigrams(self, text: bytes) -> np.ndarray:
        """Return the distinct trigrams of the lower-cased, space-padded text, collapsing separators to one space."""
        normalized = unicodedata.normalize(
            "NFC", f" {text.decode(errors='replace')} "
        ).lower()
        code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        categories = self._kinds_of(code_points)
        if categories.max() < _LETTER:
            return code_points[:0]
        in_word = categories != _SEPARATOR
        symbols = np.where(in_word, code_points, _SPACE)[
            in_word | np.concatenate(([True], in_word[:-1]))
        ]
        return distinct(
            (symbols[:-2] << _CODE_BITS | symbols[1:-1]) << _CODE_BITS | symbols[2:]
        )

    def bundle(
        self, trigrams: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the sum of the trigram vectors, weighted by ``weights`` if given."""
        first, second, third = self._slots_of(
            trigrams >> np.array([[2], [1], [0]]) * _CODE_BITS & 2**_CODE_BITS - 1
        )
        negative_counts = np.zeros(self._dimensions)
        for start in range(0, len(trigrams), _BUNDLE_ROWS):
            rows = slice(start, start + _BUNDLE_ROWS)
            bound = (
                self._rotations[2][first[rows]]
                ^ self._rotations[1][second[rows]]
                ^ self._rotations[0][third[rows]]
            )
            bits = np.unpackbits(bound.ravel()).reshape(-1, self._dimensions)
            negative_counts += (
                bits.sum(axis=0, dtype=np.uint8)
                if weights is None
                else weights[rows].astype(float) @ bits
            )
        return (
            len(trigrams) if weights is None else weights.sum()
        ) - 2 * negative_counts

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        categories = self._kinds[code_points]
        if categories.min() > _UNSEEN:
            return categories
        for code_point in distinct(code_points[categories == _UNSEEN]).tolist():
            self._kinds[code_point] = {"L": _LETTER, "M": _MARK}.get(
                unicodedata.category(chr(code_point))[0], _SEPARATOR
            )
        return self._kinds[code_points]

    def _slots_of(self, code_points: np.ndarray) -> np.ndarray:
        uncached = code_points[self._slots[code_points] < 0]
        if len(uncached):
            uncached = distinct(uncached)
            self._slots[uncached] = np.arange(len(uncached)) + self._rotations.shape[1]
            bits = np.array(
                [
                    np.random.PCG64(code_point).random_raw(self._dimensions) & 1
                    for code_point in uncached.tolist()
                ],
                bool,
            )
            rotated = [
                np.packbits(np.roll(bits, shift, axis=1), axis=1) for shift in range(3)
            ]
            self._rotations = np.concatenate([self._rotations, rotated], axis=1)
        return self._slots[code_points]


def train_language_model(
    labelled_docs: DataFrame, dimensions: int = 4096
) -> LanguageModel:
    """Train one prototype per ``lang`` value on all rows, ignoring those with a null ``lang`` or no letters.

    Each trigram is weighted by the square root of its document frequency, so common trigrams do not dominate.
    """
    if dimensions < 8 or dimensions % 8:
        raise ValueError("dimensions must be a positive multiple of 8")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TrigramEncoder(dimensions)
        for lang, rows in _split_by_language(batches):
            for texts in iter_chunks(rows["text"]):
                trigrams, counts = np.unique(
                    np.concatenate(list(map(encoder.trigrams, texts))),
                    return_counts=True,
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "trigram": trigrams,
                        "texts": counts,
                    }
                )

    def bundle_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TrigramEncoder(dimensions)
        for lang, rows in _split_by_language(batches):
            vector = encoder.bundle(
                rows["trigram"].to_numpy(), rows["weight"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, dimensions),
                    "axis": np.arange(dimensions),
                    "value": vector,
                }
            )

    sums = (
        labelled_docs.where(col("lang").isNotNull())
        .select(col("lang").cast("string"), utf8("text").alias("text"))
        .mapInArrow(count_trigrams, "lang string, trigram long, texts long")
        .groupBy("lang", "trigram")
        .agg(F.round(sqrt(F.sum("texts"))).alias("weight"))
        .mapInArrow(bundle_trigrams, "lang string, axis long, value double")
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .limit(MAX_LANGUAGES * dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("axis", "ascending")])
    )
    if len(sums) > MAX_LANGUAGES * dimensions:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    vectors = sums["value"].to_numpy().reshape(-1, dimensions)
    languages = tuple(sums["lang"].unique().to_pylist())
    return LanguageModel(
        languages, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the language of the nearest prototype) and ``score`` (its cosine similarity, floored at 0).

    A text that is null or has no letters is labelled ``und`` with score 0. Ties are broken alphabetically. A model
    with no languages predicts null.
    """
    return with_derived_columns(
        docs,
        _predict_language(model),
        lambda prediction: {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
        },
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (by default, any in the model), leaving the columns unchanged.

    The default ``min_score`` is three standard deviations above what a text in an unknown script scores by chance.
    Texts with no letters are always dropped. A model with no languages cannot classify, so it keeps all other rows.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    threshold = 3 / model.prototypes.shape[1] ** 0.5 if min_score is None else min_score

    def should_keep(prediction: Column) -> Column:
        return prediction["lang"].isNull() | (
            prediction["lang"].isin(allowed_languages)
            & (prediction["score"] >= threshold)
        )

    return filter_by_result(docs, _predict_language(model), should_keep)


def _predict_language(model: LanguageModel) -> Column:
    get_encoder = lazy_per_task(lambda: TrigramEncoder(model.prototypes.shape[1]))

    def predict(text: bytes) -> tuple[str | None, float]:
        trigrams = get_encoder().trigrams(text)
        if not len(trigrams) or not model.languages:
            return (None if len(trigrams) else UNDETERMINED), 0.0
        profile = get_encoder().bundle(trigrams)
        similarities = model.prototypes @ profile / (np.linalg.norm(profile) or 1.0)
        return model.languages[similarities.argmax()], min(
            max(float(similarities.max()), 0.0), 1.0
        )

    return map_texts("text", predict, "lang string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with one third of the corpus held out from training."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", assign_fold(3) == 1)
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
