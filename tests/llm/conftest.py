"""Fixtures for small test corpora. All text is synthetic."""

from __future__ import annotations

import pytest

from finstress.llm import spreading
from finstress.llm.tables import get_tokenizer_path
from tests.llm.corpus import documents, edge_case_documents


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return get_tokenizer_path("word_bpe_49k.json")


@pytest.fixture
def odd_docs(spark):
    return edge_case_documents(spark)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def like_a_cluster(settings, monkeypatch):
    """Simulate cluster-scale execution by disabling broadcasts and shuffle partition coalescing."""
    monkeypatch.setattr(spreading, "MAX_BROADCAST_ENTRIES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
