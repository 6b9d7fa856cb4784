from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pestlake.llm.queries import TOKENIZER
from pestlake.llm.tokenizing import resolve_tokenizer_path
from pestlake.runtime import default_settings


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path: str) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(tokenizer_path)
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Simulate large tables: disable coalescing and auto-broadcast, and use small Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    }
    with default_settings(spark, settings):
        yield
