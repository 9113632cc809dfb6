import pytest

from tallyhouse.llm.corpus import BYTE_VOCABULARY, WORD_VOCABULARY, get_tokenizer_path


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return get_tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return get_tokenizer_path(WORD_VOCABULARY)
