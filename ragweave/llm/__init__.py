"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents or pages; the jobs
in :mod:`ragweave.llm.jobs` apply them to a folder of tables.
"""
