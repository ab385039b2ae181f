"""Corpus operator tests. ``TOKENIZER_DIR`` points to the directory containing the vocabulary files."""
