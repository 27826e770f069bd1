"""Prepare a text corpus for language model training: filter, deduplicate, redact, score, tokenise and pack.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- texts are processed in full and each input row produces one output row, so empty input gives empty output;
- null text is treated as empty, and invalid UTF-8 bytes as U+FFFD;
- ``doc_id`` may be null or duplicated, and duplicate rows are treated as separate documents;
- other columns are never read, and any with the same name as an output column are overwritten.
"""
