"""Language identification by nearest centroid.

A text becomes a vector of its byte n-grams (one to three bytes, over letters and the gaps
between words), hashed to a fixed number of dimensions, weighted by TF-IDF and normalised. The
labelled texts of each language are clustered, and the clusters' centroids stand for the
language. A text gets the language of the centroid with the largest cosine. Texts that lie
much further from every centroid than any training text did are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseline.llm.sketches import Batches
from caseline.llm.word_arrays import byte_slices

DIMENSION_BITS = 12
DIMENSIONS = 1 << DIMENSION_BITS
UNDETERMINED = "und"

_LETTER = np.zeros(256, np.uint64)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def ngram_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, counts) of consecutive texts: a row of hashed n-gram counts for each."""
    for row, data, offsets in byte_slices(column, texts=50):
        texts = len(offsets) - 1
        # A gap before and after each text keeps n-grams from spanning two texts.
        text = np.repeat(np.arange(texts), np.diff(offsets))
        letters = np.zeros(len(data) + 2 * texts + 2, np.uint64)
        letters[np.arange(len(data)) + 2 * text + 2] = _LETTER[data]
        owner = np.zeros(len(letters), np.int64)
        owner[np.arange(len(data)) + 2 * text + 2] = text
        if texts:
            owner[offsets[1:] + 2 * np.arange(texts) + 2] = np.arange(texts)
        counts = np.zeros(texts * DIMENSIONS)
        a, b, c = letters[2:], letters[1:-1], letters[:-2]
        for gram, some in (
            (a, a > 0),
            ((b << np.uint64(8)) | a | np.uint64(1 << 24), (a > 0) | (b > 0)),
            ((c << np.uint64(16)) | (b << np.uint64(8)) | a | np.uint64(2 << 24), (b > 0) & ((a > 0) | (c > 0))),
        ):
            cell = ((gram[some] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - DIMENSION_BITS)).astype(np.int64)
            counts += np.bincount(owner[2:][some] * DIMENSIONS + cell, minlength=len(counts))[: len(counts)]
        yield row, counts.reshape(texts, DIMENSIONS)


@dataclass
class LanguageModel:
    languages: list[str]
    """The language of each centroid."""
    idf: np.ndarray
    centroids: np.ndarray
    least: float
    """Texts with a smaller cosine to every centroid are rejected."""

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = (np.log1p(counts) * self.idf).astype(np.float32)
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def fit_languages(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
    sample: int = 400, clusters: int = 4, rejection: float = 0.5,
) -> LanguageModel:
    """Centroids from at most ``sample`` labelled texts of each language, chosen by a hash of their id.

    Rows with a null language, a null text or a text without letters are not used. Texts are
    rejected below ``rejection`` times the smallest cosine of a training text.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(language_column).alias("lang"), F.col(text_column).alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & has_letter("text"))
    # First within buckets, so that no task ranks all texts of a language.
    chosen = rows.select("id", "lang", F.xxhash64("id").alias("place"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(64)).alias("bucket"))
    for group in (["lang", "bucket"], ["lang"]):
        order = Window.partitionBy(*group).orderBy("place", "id")
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample)
    chosen = rows.join(F.broadcast(chosen.select("id").distinct()), "id")

    def count(batches: Batches) -> Batches:
        for batch in batches:
            for row, counts in ngram_counts(batch.column(1)):
                cells = [x.tobytes() for x in counts.astype(np.float32)]
                yield pa.record_batch([batch.column(0).slice(row, len(cells)), pa.array(cells, pa.binary())], ["lang", "counts"])

    found = chosen.select("lang", "text").mapInArrow(count, "lang string, counts binary").collect()
    found.sort(key=lambda r: (r.lang, bytes(r.counts)))
    if not found:
        return LanguageModel([], np.ones(DIMENSIONS), np.zeros((0, DIMENSIONS), np.float32), 0.0)
    counts = np.stack([np.frombuffer(r.counts, np.float32) for r in found])
    language = np.array([r.lang for r in found])
    model = LanguageModel([], np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1, np.zeros(0), 0.0)
    vectors, centroids = model.vectors(counts), []
    for name in sorted(set(language)):
        for centroid in _clusters(vectors[language == name], clusters):
            model.languages.append(str(name))
            centroids.append(centroid)
    model.centroids = np.stack(centroids)
    model.least = rejection * float((vectors @ model.centroids.T).max(1).min())
    return model


def _clusters(vectors: np.ndarray, clusters: int, steps: int = 10) -> np.ndarray:
    """Spherical k-means; the first centroids are the mean and the vectors furthest from those chosen."""
    centres = [vectors.mean(0)]
    while len(centres) < min(clusters, len(vectors)):
        centres.append(vectors[(vectors @ np.stack(centres).T).max(1).argmin()])
    centres = np.stack(centres)
    for _ in range(steps):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        nearest = (vectors @ centres.T).argmax(1)
        centres = np.stack([vectors[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centres)])
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def has_letter(text_column: str):
    """Whether a text has a letter of any script."""
    return F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with language (of the nearest centroid), similarity (its cosine) and rejected.

    Null texts and texts without a letter are ``und`` with similarity 0 and are rejected, as
    are texts unlike all training texts, which keep their nearest language. Columns of
    ``docs`` with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("language", "similarity", "rejected")

    # Only texts go to Python and only answers come back; the other columns stay where they are.
    @F.arrow_udf("language string, similarity double, rejected boolean")
    def nearest(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for texts, letters in columns:
            letter = letters.to_numpy(zero_copy_only=False).astype(bool)
            centroid, cosine = np.full(len(texts), -1), np.zeros(len(texts))
            if known.languages:
                for row, counts in ngram_counts(texts):
                    near = known.vectors(counts) @ known.centroids.T
                    centroid[row : row + len(counts)], cosine[row : row + len(counts)] = near.argmax(1), near.max(1)
            centroid, cosine = np.where(letter, centroid, -1), np.where(letter, np.clip(cosine, 0, 1), 0)
            yield pa.StructArray.from_arrays(
                [pa.array(names[centroid], pa.string()), pa.array(cosine), pa.array(~letter | (cosine < known.least))],
                ["language", "similarity", "rejected"])

    # Spark would otherwise ask again for each use of the answer.
    answer = nearest.asNondeterministic()(F.col(text_column), has_letter(text_column))
    return kept.withColumn("rejected", answer).select(
        *[F.col(f"`{c}`") for c in kept.columns], "rejected.language", "rejected.similarity", "rejected.rejected")
