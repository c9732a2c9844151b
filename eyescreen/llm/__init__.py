"""Corpus preparation for language-model training: filtering, deduplication, redaction, mixing and tokenization.

Operators take a DataFrame with a ``text`` column and, where documented, ``doc_id``, ``lang`` or ``source``. They keep
all rows and pass other columns through unchanged; an output column overwrites any input column of the same name.
Empty input produces an empty result with the full schema.
"""
