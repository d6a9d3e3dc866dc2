"""Operators that prepare a text corpus for training language models.

One module per operator; :mod:`chargewatch.llm.queries` applies each of them
to a folder of Parquet tables.
"""
