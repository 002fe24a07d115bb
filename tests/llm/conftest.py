"""Fixtures for the corpus operators."""

import os

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.queries import TOKENIZER_FILE
from tallyhouse.llm.tokens import Tokenization


@pytest.fixture(scope="session")
def tokenization():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}",
            pytrace=False,
        )
    return Tokenization.named(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def plain_ids(tokenization):
    """Return a function that encodes text directly with the tokenizer and appends the EOS ID."""
    tokenizer = Tokenizer.from_file(tokenization.path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
