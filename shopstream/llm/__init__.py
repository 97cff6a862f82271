"""Preparation of text corpora for training language models.

Each module holds one operation on a DataFrame of documents, pages or
vectors; ``jobs`` applies them to the tables of a folder. Text work that Spark
has no built-in for runs in Arrow UDFs, on bounded pieces of each batch.
"""
