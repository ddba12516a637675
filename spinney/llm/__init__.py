"""Text corpus preparation for language models: filtering, deduplication, tokenization and packing.

Unless documented otherwise, operators read an integer ``doc_id`` and a string ``text``. Null texts are
treated as empty, texts are never truncated, and empty input gives empty output. A word is a run of
characters other than the space and U+0009 to U+000D. Operators that add columns overwrite existing
columns of the same name and preserve the rest.
"""
