"""Operators that turn a raw corpus into training data for language models.

*Documents* are DataFrames with an integer ``doc_id`` and a ``text``; *pages* have an integer
``page_id``, a ``url`` and ``html``. All columns are nullable. Operators read only their documented
columns, so extra columns can have any name: reports omit them and filters pass them through.

``rowtide.llm.queries`` applies each operator to a directory of tables.
"""
