"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operation over tables of documents, pages or vectors;
``jobs`` binds them to a folder of Parquet tables.  Nothing else in the
library depends on this package.
"""
