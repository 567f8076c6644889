import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus(test_data):
    """Return the path to a small representative corpus."""
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_folder():
    return Path(os.environ["TOKENIZER_DIR"])
