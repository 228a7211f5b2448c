"""Prepare a text corpus for training language models.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. They read only
the columns they specify, so other columns can have any name, and filtering operators pass all
input columns through unchanged. Null text is treated as empty, and empty input yields empty output.

Nothing else in the library imports this package.
"""
