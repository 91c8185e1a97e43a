"""Operators for preparing language-model training data.

Each module holds one operator as DataFrame-to-DataFrame functions, and one
query function of ``(spark, root)`` that applies it to the whole table
``<root>/documents.parquet`` (doc_id, text, lang, source, n_chars).

Words are maximal runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  A null text is an empty text.
"""
