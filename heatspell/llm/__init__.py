"""Preparation of text corpora for training language models, on Spark.

Each module holds one operator (``DataFrame`` in, ``DataFrame`` out) and the
job that applies it to a folder of tables.  Text operators read whole texts;
a null text counts as an empty one unless an operator says otherwise.
"""
