"""Test language identification on held-out texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.llm import language, queries
from clickledger.llm.language import fit_languages, identify_languages, ngram_counts
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

# A synthetic two-script language, which a single centroid would fit poorly, and a single-script language.
LABELS = {"en": "twofold", "ru": "twofold", "de": "plain"}
TRAINING_ROWS = [
    (seed, generate_text(seed, 5 + 4 * seed, script), label)
    for script, label in LABELS.items()
    for seed in range(60)
]
INVALID_TRAINING_ROWS = [
    (1, None, "ghost"),
    (2, "123", "ghost"),
    (3, "unlabelled", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        add_conflicting_columns(
            documents(spark, TRAINING_ROWS + INVALID_TRAINING_ROWS), "rank draw n_texts"
        )
    )


def test_features_count_letter_ngrams_across_entire_text(monkeypatch):
    padded = " abab ç ab "
    expected = Counter(
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    )
    features, counts = ngram_counts("Abab, 12 Ç\nab".encode())
    assert sorted(counts) == sorted(expected.values())
    monkeypatch.setattr(language, "_CHARACTERS_PER_STEP", 2)
    assert np.array_equal(ngram_counts("abab ç ab".encode()), (features, counts))


def test_classifies_unseen_texts_in_either_script_with_high_score(spark, model):
    centroid_counts = dict(
        model.languages.select("lang", F.size("centroids")).collect()
    )
    assert centroid_counts["twofold"] > 1 and set(centroid_counts) == set(
        LABELS.values()
    )
    rows = [
        (0, generate_text(seed, 150, script), label)
        for script, label in LABELS.items()
        for seed in range(100, 120)
    ]
    for row in identify_languages(documents(spark, rows), model).collect():
        assert (
            row["lang_pred"] == row["lang"]
            and 0.8 < row["score"] <= 1
            and not row["rejected"]
        )


def test_rejects_unknown_language_but_accepts_short_text(spark, model):
    rows = [
        (1, "Η γρήγορη καφέ αλεπού πηδά πάνω από τον τεμπέλη σκύλο " * 3),
        (2, generate_text(200, 2, "de")),
    ]
    assert collect_sorted_rows(
        identify_languages(documents(spark, rows), model), "doc_id", "rejected"
    ) == [(1, True), (2, False)]


def test_edge_case_rows_get_known_language_unless_they_have_no_letters(spark, model):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "lang_pred score rejected"
    )
    result = identify_languages(docs, model).collect()
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        make_edge_case_rows()
    )
    for row in result:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in LABELS.values() and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)


def test_blockwise_predictions_match_single_broadcast(spark, model):
    docs = documents(spark, TRAINING_ROWS[::7] + make_edge_case_rows())
    single_block_rows, multi_block_rows = (
        collect_sorted_rows(identify_languages(docs, model, block_bytes=size))
        for size in (10**9, 1)
    )
    assert multi_block_rows == [
        pytest.approx(row, abs=1e-5) for row in single_block_rows
    ]


def test_bounded_sample_is_independent_of_duplicates_and_partitioning(spark):
    baseline_model = fit_languages(
        documents(spark, TRAINING_ROWS, 1), docs_per_language=20
    )
    model_with_duplicates = fit_languages(
        documents(spark, TRAINING_ROWS + TRAINING_ROWS[:1] * 500, 5),
        docs_per_language=20,
    )
    assert collect_sorted_rows(baseline_model.languages) == collect_sorted_rows(
        model_with_duplicates.languages
    )
    assert baseline_model.idf.max() == pytest.approx(1 + np.log(41))


def test_empty_model_predicts_undetermined_without_rejecting_alphabetic_text(spark):
    empty_model = fit_languages(documents(spark, []))
    result = identify_languages(documents(spark, [(1, "word")]), empty_model)
    assert collect_sorted_rows(result, "lang_pred", "rejected") == [("und", False)]
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = queries.read_documents(spark, sample_dir)
    masked_df = docs.withColumn(
        "lang", F.when(queries.is_held_out(), "leaked").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    result = (
        queries.predicted_languages(spark, str(tmp_path))
        .join(docs, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert len(result) > 200 and (result["lang_pred"] == result["lang"]).mean() > 0.97
    assert result["rejected"].mean() < 0.01 and "leaked" not in set(result["lang_pred"])
