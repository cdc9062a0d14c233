"""Prepare text for language-model training: filter, deduplicate, mix, format, search and encode.

Document operators read the `doc_id` and `text` columns, plus any others listed in their docstrings.
Extra input columns never collide with an operator's internal columns: they are ignored, or passed
through unchanged by operators that return documents.
"""
