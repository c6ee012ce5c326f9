"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator with its own interface; :mod:`tallyworks.llm.queries` applies
them to a folder of tables. Nothing else in the library imports this subpackage.
"""
