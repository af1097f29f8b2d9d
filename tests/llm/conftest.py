import os
from collections.abc import Callable
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from claimtrail.llm.byte_level import read_tokenizer_definition


@pytest.fixture(scope="session")
def definition() -> str:
    return read_tokenizer_definition()


@pytest.fixture(scope="session")
def tokenizer(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="session")
def library_ids(tokenizer) -> Callable[[str | None], list[int]]:
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def word_level_definition() -> str:
    """Return a tokenizer definition that lowercases text and uses end-of-word markers, unlike plain byte-level BPE."""
    return read_tokenizer_definition(
        str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    )


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")
