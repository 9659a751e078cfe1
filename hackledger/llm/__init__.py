"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames and a ``run_*`` function that
applies it to the tables of a folder: document quality and toxicity scores,
URL rules, source mixing, exact and near-duplicate groups of texts and
vectors, personal-data spans, and packing of token ids into sequences.
"""
