"""Shared fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from railspark.llm.tokens import default_tokenizer_path


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes a full text to token IDs directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def like_a_cluster(configure):
    """Disable shuffle partition coalescing and auto-broadcast joins to mimic large tables."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
