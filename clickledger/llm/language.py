"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each language's training
vectors are clustered with spherical k-means, so different scripts, spellings and registers get their own centroids.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickledger.functions.columns import all_not_null
from clickledger.llm.tasks import (
    iter_texts,
    apply_text_udf,
    temp_column_name,
    with_struct_fields,
)
from clickledger.operators.lookups import lookup_join
from clickledger.operators.ordering import assign_ids, top_k_per_group
from clickledger.workspace import broadcast_if_small, distribute_library, stage

UNDETERMINED = "und"
LONGEST_NGRAM = 3
FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS

# Fits 256 languages with four centroids each.
BLOCK_BYTES = 128 * 1024 * 1024

# Short texts have low similarity to every centroid, so scores are compared within power-of-two size bands.
_SIZE_BANDS = FEATURE_BITS + 2
_MIXER = np.uint32(0x9E3779B1)
_CHARACTERS_PER_STEP = 1 << 20
_CLUSTERING_STEPS = 10
_MARK, _LETTER = 1, 2
_FLOATS = pa.list_(pa.float32())
_LANGUAGES = pa.schema(
    [("lang", pa.string()), ("centroids", pa.list_(_FLOATS)), ("typical", _FLOATS)]
)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Fitted ``idf`` weights and a DataFrame of ``centroids`` per ``lang``, indexed by a 1-based ``number``.

    The ``typical`` column holds the median cosine similarity of a language's training texts in each size band.
    """

    idf: np.ndarray
    languages: DataFrame

    def blocks(self, max_bytes: int) -> Iterator[Centroids]:
        """Yield centroids in language order, in as few blocks as ``max_bytes`` allows. Always yields at least one."""
        n_languages, max_centroids = self.languages.agg(
            F.count("*"), F.max(F.size("centroids"))
        ).first()
        languages_per_block = max(
            max_bytes // ((max_centroids or 1) * self.idf.nbytes), 1
        )
        for start in range(1, max(n_languages, 1) + 1, languages_per_block):
            block = self.languages.where(
                F.col("number").between(start, start + languages_per_block - 1)
            )
            rows = block.select(
                "number", "lang", "typical", F.posexplode("centroids")
            ).toArrow()
            rows = rows.sort_by([("number", "ascending"), ("pos", "ascending")])
            vectors, medians = (
                rows[name].combine_chunks().flatten().to_numpy()
                for name in ("col", "typical")
            )
            centroids = np.ascontiguousarray(vectors.reshape(-1, FEATURES).T)
            yield Centroids(
                rows["lang"].to_pylist(),
                self.idf,
                centroids,
                medians.reshape(-1, _SIZE_BANDS),
            )


@dataclass(frozen=True)
class Centroids:
    """Model block broadcast to tasks. Each centroid has a language, a ``vectors`` column and a ``typical`` row."""

    languages: list[str]
    idf: np.ndarray
    vectors: np.ndarray
    typical: np.ndarray

    def nearest(
        self, text: bytes | None, min_closeness: float
    ) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, its cosine similarity, and whether the text is rejected."""
        features, weights = tf_idf(ngram_counts(text or b""), self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, not len(features)
        similarities = weights @ self.vectors.take(features, axis=0)
        best_index = similarities.argmax()
        is_rejected = (
            similarities[best_index]
            < min_closeness * self.typical[best_index, len(features).bit_length()]
        )
        return (
            self.languages[best_index],
            min(float(similarities[best_index]), 1.0),
            bool(is_rejected),
        )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_closeness: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected``, based only on each full ``text``.

    A text is rejected if its score is below ``min_closeness`` times the training median for its size band and
    predicted language. Texts that are null or have no letters are labelled ``und``, score 0 and are rejected. A model
    with no languages also labels all other texts ``und``, but does not reject them. Ties go to the language that sorts
    first. Rows are processed independently, so duplicates get identical results. Existing output columns are
    overwritten and all others pass through. Empty input returns no rows.

    No shuffle is required. Centroids are broadcast in blocks of up to ``block_bytes``, with one text scan per block.
    """
    best_col = temp_column_name()
    for block_index, block in enumerate(model.blocks(block_bytes)):
        pred = _predict_nearest_language(docs.sparkSession, block, min_closeness)
        if block_index == 0:
            docs = docs.withColumn(best_col, pred)
        else:
            new_col = temp_column_name()
            best = F.when(
                F.col(new_col)["score"] > F.col(best_col)["score"], F.col(new_col)
            ).otherwise(F.col(best_col))
            docs = (
                stage(docs, "language-scores")
                .withColumn(new_col, pred)
                .withColumn(best_col, best)
                .drop(new_col)
            )
    return with_struct_fields(docs, F.col(best_col)).drop(best_col)


def fit_languages(
    labelled: DataFrame, centroids_per_language: int = 4, docs_per_language: int = 1000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using up to ``docs_per_language`` distinct full texts per language.

    Rows with a null label or no letters are ignored. Sampling is based on a text hash, so it is independent of the
    input partitioning. Each language is clustered in its own task.
    """
    spark = labelled.sparkSession
    distribute_library(spark)
    valid_docs = labelled.where(
        all_not_null("lang") & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    sizes = valid_docs.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("n_texts")
    )
    sample = stage(
        _sample_training_texts(
            valid_docs, broadcast_if_small(sizes), docs_per_language
        ),
        "language-sample",
    )
    idf = _inverse_document_frequencies(sample)

    def fit_centroids(rows: pa.Table) -> pa.Table:
        texts = iter_texts(rows.sort_by("rank")["text"].combine_chunks())
        vectors = [
            tf_idf(counts, idf) for counts in map(ngram_counts, texts) if len(counts[0])
        ]
        if not vectors:
            return _LANGUAGES.empty_table()
        centroids = spherical_k_means(vectors, centroids_per_language)
        record = [
            rows["lang"][0].as_py(),
            list(centroids.T),
            _median_cosines_by_size(vectors, centroids),
        ]
        return pa.table([[value] for value in record], schema=_LANGUAGES)

    fitted = stage(
        sample.groupBy("lang").applyInArrow(
            fit_centroids, from_arrow_schema(_LANGUAGES)
        ),
        "centroids",
    )
    return LanguageModel(idf, assign_ids(fitted, "number", ["lang"]))


def ngram_counts(text: bytes) -> SparseVector:
    """Return hashed character n-gram indices and counts, ignoring case and collapsing word separators to one space."""
    code_points = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), np.uint32
    )
    classes = _character_classes().take(code_points)
    if classes.max() < _LETTER:
        return np.empty(0, np.intp), np.empty(0, np.intp)
    in_word = classes.astype(bool)
    symbols = (code_points * in_word)[
        np.append(True, in_word[1:] | in_word[:-1])
    ] + np.uint32(1)
    counts = 0
    for start in range(0, len(symbols), _CHARACTERS_PER_STEP):
        segment = symbols[start : start + _CHARACTERS_PER_STEP + LONGEST_NGRAM - 1]
        hashes = [segment * _MIXER]
        for offset in range(1, LONGEST_NGRAM):
            hashes.append((hashes[-1][:-1] + segment[offset:]) * _MIXER)
        features = np.concatenate([part[:_CHARACTERS_PER_STEP] for part in hashes]) >> (
            32 - FEATURE_BITS
        )
        segment_counts = np.bincount(features, minlength=FEATURES)
        counts = counts + segment_counts if start else segment_counts
    features = np.flatnonzero(counts > 0)
    return features, counts[features]


def tf_idf(counts: SparseVector, idf: np.ndarray) -> SparseVector:
    """Return the L2-normalized TF-IDF vector, using sublinear term frequency scaling."""
    features, term_counts = counts
    weights = (1 + np.log(term_counts.astype(np.float32))) * idf.take(features)
    return features, weights / np.sqrt(weights @ weights)


def spherical_k_means(vectors: list[SparseVector], k: int) -> np.ndarray:
    """Return up to ``k`` unit-norm centroids as columns. Initial clusters split the vectors evenly by feature count."""
    size_order = np.argsort([len(features) for features, _ in vectors], kind="stable")
    assignments = np.argsort(size_order) * k // len(vectors)
    for _ in range(_CLUSTERING_STEPS):
        sums = np.zeros((k, FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        sums = sums[np.unique(assignments)]
        centroids = np.ascontiguousarray(
            (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T
        )
        prev_assignments = assignments
        assignments = _cosine_similarities(vectors, centroids).argmax(axis=1)
        if np.array_equal(prev_assignments, assignments):
            break
    return centroids


def _predict_nearest_language(
    spark: SparkSession, block: Centroids, min_closeness: float
) -> Column:
    block_bc = spark.sparkContext.broadcast(block)
    schema = "lang_pred string, score double, rejected boolean"
    return apply_text_udf(
        spark,
        "text",
        schema,
        lambda: partial(block_bc.value.nearest, min_closeness=min_closeness),
    )


def _cosine_similarities(
    vectors: list[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _median_cosines_by_size(
    vectors: list[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    """Return the median top similarity per size band, interpolating towards 0 below the smallest observed band."""
    max_similarities = _cosine_similarities(vectors, centroids).max(axis=1)
    bands = np.array([len(features).bit_length() for features, _ in vectors])
    observed_bands = np.unique(bands)
    medians = [np.median(max_similarities[bands == band]) for band in observed_bands]
    return np.interp(
        np.arange(_SIZE_BANDS), [0, *observed_bands], [0, *medians]
    ).astype(np.float32)


def _sample_training_texts(
    docs: DataFrame, sizes: DataFrame, docs_per_language: int
) -> DataFrame:
    """Sample the texts with the smallest hashes per language, filtering out high hash values before any shuffle."""
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    filtered = lookup_join(docs, sizes, ["lang"]).where(
        draw * F.col("n_texts") <= 1.5 * docs_per_language + 30
    )
    deduped = filtered.select(
        F.col("lang").cast("string"), F.col("text").cast("binary"), draw.alias("draw")
    ).distinct()
    return top_k_per_group(deduped, ["lang"], ["draw"], docs_per_language).drop("draw")


def _inverse_document_frequencies(sample: DataFrame) -> np.ndarray:
    def extract_features(text: bytes) -> tuple:
        return (ngram_counts(text)[0],)

    features_struct = apply_text_udf(
        sample.sparkSession, "text", "features array<long>", lambda: extract_features
    )
    exploded = sample.select(features_struct.alias("found")).select(
        F.explode("found.features").alias("feature")
    )
    feature_counts = exploded.groupBy("feature").count().toArrow()
    doc_frequencies = np.zeros(FEATURES)
    doc_frequencies[feature_counts["feature"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()
    return (1 + np.log((1 + sample.count()) / (1 + doc_frequencies))).astype(np.float32)


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to ``_LETTER``, ``_MARK`` (combining mark) or 0 for anything else."""
    classes = {"L": _LETTER, "M": _MARK}
    return np.array(
        [
            classes.get(unicodedata.category(chr(cp))[0], 0)
            for cp in range(sys.maxunicode + 1)
        ],
        np.uint8,
    )
