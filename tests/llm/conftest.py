"""Shared vocabulary and encoder fixtures for the tokenizer tests."""

import pytest

from tillworth.llm.fragments import FragmentEncoder, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def encoder(vocabulary):
    return FragmentEncoder(vocabulary)
