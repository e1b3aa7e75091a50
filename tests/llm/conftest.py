"""Shared tokenizer fixtures."""

import os

import pytest
from tokenizers import Tokenizer

from tillcast.llm.bpe import DEFAULT_VOCABULARY, BytePairTokenizer


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="session")
def tokenizer(spark) -> BytePairTokenizer:
    return BytePairTokenizer(spark)
