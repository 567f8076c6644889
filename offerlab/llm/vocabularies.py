"""Read tokenizer files. Their contents are shipped with each task, so executors need no local copy."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20


def read_vocabulary(file: str | Path) -> bytes:
    """Return the contents of a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is too large to send to every task: the limit is {MAX_FILE_BYTES} bytes"
        )
    return path.read_bytes()
