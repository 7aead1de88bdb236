"""Test corpus queries that have a SQL equivalent against their reference SQL."""

from __future__ import annotations

import pytest

from clickledger.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_matches_sql, get_reference_sql


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 45 + seed) for seed in range(30)),
    ]
    documents(spark, enumerate(texts)).toPandas().to_parquet(
        data_dir / "documents.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("query", [queries.balanced_shards, queries.quality_verdicts])
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_query_matches_reference_sql(request, spark, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        query(spark, data_dir).toArrow(), data_dir, get_reference_sql(query)
    )
