"""Operators that prepare a text corpus for training language models.

Documents are rows with a bigint `doc_id` and a string `text`. Each operator reads only the columns it
specifies. When an operator adds columns, they overwrite input columns of the same name, and all other
columns pass through. Nothing else in the library depends on this package.
"""
