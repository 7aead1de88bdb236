"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a full table.

``data_dir`` contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``) and ``embeddings.parquet`` (``vec_id``,
``embedding``). Queries that need a tokenizer load it from the directory specified by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm import neighbours
from clickledger.llm.bpe import encode_documents
from clickledger.llm.chunking import deduplicate_passages
from clickledger.llm.language import fit_languages, identify_languages
from clickledger.llm.near_duplicates import group_near_duplicates
from clickledger.llm.packing import pack_documents
from clickledger.llm.pseudonyms import pseudonymize, get_session_key
from clickledger.llm.quality_rules import BASE_MEASURES, BASE_RULES, apply_rules
from clickledger.llm.sharding import assign_shards, document_size
from clickledger.llm.sketches import Sketcher
from clickledger.llm.token_files import read_token_files, write_token_files
from clickledger.llm.tokens import resolve_tokenizer_path
from clickledger.workspace import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 4096
SHARDS = 24
PRUNING_FACTOR = 1.5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_held_out() -> Column:
    """Return a predicate selecting a deterministic 25% holdout set for evaluating language predictions."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def pseudonymous_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with PII replaced by format-preserving pseudonyms, along with the replacement spans."""
    return pseudonymize(
        read_documents(spark, data_dir).select("doc_id", "text"), get_session_key(spark)
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and report the bytes removed from each text."""
    return deduplicate_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of contiguous IDs, balanced by byte size. Null text counts as zero bytes."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    sizes_df = docs.select(
        "doc_id", document_size().alias("size"), F.crc32("text").alias("text_crc32")
    )
    return assign_shards(
        sizes_df, SHARDS, F.col("size"), ["doc_id", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose ID is divisible by 100."""
    vectors_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries_df = vectors_df.filter(F.col("vec_id") % 100 == 0)
    return neighbours.search(
        neighbours.build_index(vectors_df), queries_df, k=10, factor=PRUNING_FACTOR
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token IDs to Arrow files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(TOKENIZER),
        END_ID,
        SEQUENCE_LENGTH,
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning its token count and SHA-256 digests of the token IDs and decoded text."""
    encoded_df = encode_documents(
        read_documents(spark, data_dir), resolve_tokenizer_path(TOKENIZER), decode=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", *digests)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document or long-document chunk."""
    return pack_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER),
        END_ID,
        SEQUENCE_LENGTH,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails either base rule, and whether it passes all rules."""
    evaluated_df = apply_rules(read_documents(spark, data_dir), report=BASE_MEASURES)
    metrics = {name: F.col(name) for name in BASE_MEASURES}
    base_failed = reduce(operator.or_, (rule(metrics) for rule in BASE_RULES.values()))
    return evaluated_df.select(
        "doc_id", *BASE_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs = read_documents(spark, data_dir)
    predictions_df = identify_languages(
        docs, fit_languages(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking texts whose three-word shingles have a Jaccard similarity of at least 85%.

    ``kept`` is true where ``doc_id`` equals the component ID, so duplicate rows with that ID are all marked as kept.
    """
    groups_df = group_near_duplicates(
        read_documents(spark, data_dir), Sketcher(shingle_words=3, min_percent=85)
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups_df.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )
