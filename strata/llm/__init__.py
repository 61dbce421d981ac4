"""Preparation of text corpora for training language models: search, cleaning,
near-duplicate removal, labelling, tokenization and packing.

Nothing else in the library depends on this subpackage."""
