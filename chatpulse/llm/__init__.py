"""Text corpus preprocessing for language-model training. Not imported by the rest of the library.

A *document* is a row with an integer ``doc_id`` and a string ``text``. Both are nullable, duplicate
rows are allowed, and other columns may have any name. Null text is treated as an empty string.
"""
