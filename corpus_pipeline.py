"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results are written to
Parquet and read back, so executor loss or a restart never recomputes an earlier stage. Every stage except the last
returns the ``documents`` schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.chunking import deduplicate_passages
from clickledger.llm.language import fit_languages, identify_languages
from clickledger.llm.near_duplicates import drop_near_duplicates
from clickledger.llm.packing import pack_documents
from clickledger.llm.pseudonyms import pseudonymize, get_session_key
from clickledger.llm.queries import END_ID, SEQUENCE_LENGTH, TOKENIZER, read_documents
from clickledger.llm.sketches import Sketcher
from clickledger.llm.tokens import resolve_tokenizer_path
from clickledger.session import build_session
from clickledger.sources.store import Replace, TableStore
from clickledger.workspace import new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from the labelled documents.

    Missing labels are filled with the predicted language. If no document is labelled, all texts with letters are kept.
    """
    accepted = identify_languages(docs, fit_languages(docs)).filter(~F.col("rejected"))
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents are linked when their five-word shingles are at least 80% similar. Texts with no words are always kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), Sketcher(shingle_words=5, min_percent=80)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages after their first occurrence, and drop documents that become blank as a result.

    Texts that were already null or empty are kept unchanged.
    """
    deduplicated = deduplicate_passages(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = F.col("removed_bytes") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered = deduplicated.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null or empty texts are unchanged."""
    pseudonymized = pseudonymize(docs, get_session_key(spark))
    n_chars = F.when(F.col("n_pseudonyms") == 0, F.col("n_chars")).otherwise(
        F.length("text")
    )
    return pseudonymized.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or chunk of a long one, a position in a sequence. A null or empty text is one token."""
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), END_ID, SEQUENCE_LENGTH
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", remove_repeated_passages),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_root: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Extra columns are dropped, and empty input produces empty output.

    Each result is saved as a table named after its stage in ``output_root``, which defaults to a new scratch path in
    the shared directory. Rerunning with the same ``output_root`` skips completed stages.
    """
    store = TableStore(spark, output_root or new_scratch_path(spark, "corpus"))
    docs = read_documents(spark, sf_dir)
    if store.progress.get("source", sf_dir) != sf_dir:
        raise ValueError(
            f"{store.root} already holds a run over {store.progress['source']}."
        )
    for stage_name, stage_fn in STAGES:
        if stage_name not in store:
            store.commit(
                Replace(stage_name, stage_fn(spark, docs, sf_dir)),
                progress={"source": sf_dir},
            )
        docs = store.read(stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="a folder with documents.parquet")
    parser.add_argument("output", help="where to keep each stage's table")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output)
