"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
import tokenizers

from ringrank.llm.queries import TOKENIZER_FILE
from ringrank.llm.tokens import Tokenizer


@pytest.fixture(scope="session")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def tokenizer(spark, tokenizer_file):
    return Tokenizer(spark, tokenizer_file)


@pytest.fixture(scope="session")
def library(tokenizer_file):
    """Load the same file with ``tokenizers``, the reference implementation ours must match."""
    return tokenizers.Tokenizer.from_file(str(tokenizer_file))
