"""Test the corpus pipeline stages end to end. The card number in the texts is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickledger.sources.store import TableStore
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_packing import assert_valid_packing
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.filterwarnings("ignore:Anyone can reverse")

CARD = "4111111111111111"
PASSAGE = generate_text(500, 60)
CLEAN_DOCS = [
    (seed, generate_text(seed, 80 + seed, lang), lang)
    for seed, lang in enumerate(["en", "de"] * 20)
]
DIRTY_DOCS = [
    (100, "Η γρήγορη καφέ αλεπού πηδά πάνω από τον τεμπέλη σκύλο", None),
    (101, None, "en"),
    (102, CLEAN_DOCS[0][1], "en"),
    (103, f"{CLEAN_DOCS[1][1]} zusatz", "de"),
    (104, f"{generate_text(104, 100)} {PASSAGE}", "en"),
    (105, f"{generate_text(105, 50)} {PASSAGE} {generate_text(106, 50)}", "en"),
    (106, f"{generate_text(107, 100)} {CARD}", None),
    (107, CLEAN_DOCS[2][1].replace(" ", "  "), "en"),
]


def corpus(spark, rows):
    return documents(spark, rows).withColumns(
        {"source": F.lit("web"), "n_chars": F.length("text").cast("long")}
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    corpus(spark, CLEAN_DOCS + DIRTY_DOCS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_dir = str(tmp_path / "output")
    expected_dtypes = corpus(spark, []).dtypes
    texts_by_stage = {}
    pieces = run(spark, str(tmp_path), output_dir)
    for name, _ in STAGES[:-1]:
        docs = TableStore(spark, output_dir).read(name)
        rows = collect_sorted_rows(docs)
        texts_by_stage[name] = {
            doc_id: text for doc_id, text, *_ in rows if doc_id >= 100
        }
        assert docs.dtypes == expected_dtypes and all(
            len(text) == n_chars and lang for _, text, lang, _, n_chars in rows
        )
        assert [row[:3] for row in rows if row[0] < 100] == CLEAN_DOCS
    assert list(texts_by_stage["language_id"]) == [102, 103, 104, 105, 106, 107]
    assert (
        list(texts_by_stage["near_dedup"])
        == list(texts_by_stage["pii"])
        == [104, 105, 106]
    )
    assert [
        doc_id
        for doc_id, text in texts_by_stage["substring_dedup"].items()
        if PASSAGE[90:-70] in text
    ] == [104]
    assert (
        CARD in texts_by_stage["substring_dedup"][106]
        and CARD not in texts_by_stage["pii"][106]
    )
    assert_valid_packing(
        pieces.collect(), collect_sorted_rows(docs, "doc_id", "text"), 4096
    )
    assert set(run(spark, str(tmp_path), output_dir).inputFiles()) == set(
        pieces.inputFiles()
    )
    with pytest.raises(ValueError, match="already holds"):
        run(spark, f"{tmp_path}/.", output_dir)


@pytest.mark.parametrize(("name", "apply"), STAGES, ids=[name for name, _ in STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, apply):
    null_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.lit(None).cast("long"),
    }
    edge_case_df = add_conflicting_columns(
        corpus(spark, make_edge_case_rows()).withColumns(null_columns),
        "rejected removed_bytes n_pseudonyms kept length",
    )
    result = apply(spark, edge_case_df, "")
    assert result.toArrow().num_rows > 10 and (
        name == "packing" or tuple(result.columns) == DOCUMENT_COLUMNS
    )
    assert apply(spark, corpus(spark, []), "").collect() == []
