"""Locate and read the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the vocabulary at `path`, defaulting to `default_name` in the TOKENIZER_DIR directory.

    Only the driver needs the file; its contents are sent to the executors.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a vocabulary, or set TOKENIZER_DIR to a folder with {default_name}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
