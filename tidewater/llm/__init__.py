"""Preparation of text corpora for training language models.

Each module holds one operator on tables of documents or web pages. ``jobs`` applies them to a
folder of tables. Python code only ever sees one Arrow batch or one hash range at a time; Spark
partitions, shuffles and recovers the work.
"""
