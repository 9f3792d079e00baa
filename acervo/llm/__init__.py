"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame and column names and returns a DataFrame; the
functions of :mod:`acervo.llm.queries` apply them to a folder of tables.
Nothing else in the library imports this package.
"""
