"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, document operators take a DataFrame with a `text` column and an integer
`doc_id` column. Null text is treated as empty. IDs may be null or duplicated. Other columns pass
through regardless of name, but an output column overwrites an input column with the same name.
"""
