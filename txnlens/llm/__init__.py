"""Prepare text corpora for training language models: filter, deduplicate, format and tokenize.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Operators read only the
columns they reference, so extra columns may have any name. Null text is treated as empty. Operators
that compare or sort documents first call ``corpus.deduplicate_by_doc_id`` to resolve null and
duplicate ids. Nothing outside this subpackage depends on it.
"""
