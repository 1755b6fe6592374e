"""Operators that prepare text corpora for model training.

Each module holds one operator with a general interface; ``corpus_queries`` applies them
to the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of one folder.
"""
