from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from flatlake.llm import documents, linking
from flatlake.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that gets token IDs directly from the tokenizers library."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(params=["small", "large"])
def either_path(request, monkeypatch):
    """Run a test twice: with default thresholds, and with low thresholds that force the large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("large_data_paths")
        monkeypatch.setattr(documents, "FILTER_WORDS", 4)
        monkeypatch.setattr(linking, "LINKS_PER_TASK", 100)
        monkeypatch.setattr(linking, "BLOCK_WEIGHT", 4_000)
