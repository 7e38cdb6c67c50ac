"""Operators that turn raw text into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise, null
text is treated as empty, and every input row gets its own result even if its id is null or duplicated.
Other columns pass through unchanged, but an output column replaces any input column with the same name.
"""
