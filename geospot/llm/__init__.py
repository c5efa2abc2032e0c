"""Text operators for preparing training data: deduplication, filtering and tokens.

Every operator takes a ``documents`` DataFrame (``doc_id``, ``text``; other columns are
ignored) and returns a DataFrame.  ``queries`` applies them to a folder of tables.
"""
