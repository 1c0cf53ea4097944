from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import edge_case_documents, table


@pytest.fixture(scope="session")
def corpus_data(data_root: str) -> str:
    """Directory of sample tables containing 1,000 documents."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    table(spark, "documents", edge_case_documents()).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return table(spark, "documents", [])
