"""Shared fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from logwake.llm.bpe import DEFAULT_TOKENIZER
from logwake.llm.tables import read_documents


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="session")
def encode(tokenizer):
    """Return a reference encoder that maps a whole text to token ids using ``tokenizers`` directly."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    """Return the texts of 1,000 realistic documents, keyed and ordered by ``doc_id``."""
    return dict(
        sorted(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    )
