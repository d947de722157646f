"""Prepare a text corpus for LLM training: filtering, deduplication, mixing and tokenization.

Every operator takes a table of documents with an integer `doc_id` and a `text` column, and follows these rules:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Other columns pass through unchanged, including nulls. An output column replaces an input column of the same name.
- A document is identified by its `doc_id` and text. Each operator documents how it handles duplicate rows and null ids.
"""
