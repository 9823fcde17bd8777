"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = """
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = max(doc_id) OVER equal AS kept, text_sha256
    FROM (
        SELECT doc_id,
               sha256(translate(coalesce(text, ''),
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
        FROM documents
    )
    WINDOW equal AS (PARTITION BY text_sha256)
"""
