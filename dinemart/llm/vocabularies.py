"""Locate the vocabulary files of pretrained tokenizers. They are read once and shipped to executors with the job."""

import os
from pathlib import Path

from dinemart.errors import SettingError

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return str(Path(directory) / filename)
