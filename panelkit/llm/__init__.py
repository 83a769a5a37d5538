"""Preparation of text corpora for training language models.

Chat formatting, quality rules, main-text extraction from web pages, near-duplicate
search over vectors and texts, source mixing, privacy, boilerplate lines, toxicity,
sequence packing, hard negatives, language identification and collocations.  Each module holds one operator over DataFrames and an entry point
``job(spark, base_dir)`` that applies it to a whole table.
"""
