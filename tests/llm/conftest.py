import os

import pytest
from tokenizers import Tokenizer

from tillhouse.llm.jobs import BYTE_BPE, WORD_BPE
from tillhouse.llm.tokenizing import TokenizerFile


@pytest.fixture(scope="session")
def tokenizer_files(spark) -> dict[str, TokenizerFile]:
    return {name: TokenizerFile.open(spark, name) for name in (BYTE_BPE, WORD_BPE)}


@pytest.fixture(scope="session")
def library() -> dict[str, Tokenizer]:
    """Load the same tokenizers with the `tokenizers` library, as a reference for unsplit texts."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return {
        name: Tokenizer.from_file(f"{tokenizer_dir}/{name}")
        for name in (BYTE_BPE, WORD_BPE)
    }


@pytest.fixture(scope="session")
def ids_of(library):
    return (
        lambda name, text: library[name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")
