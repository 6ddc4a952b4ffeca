"""Preparing text corpora for language-model training: quality and toxicity
scores, language identification, deduplication, tokenising and packing.

Every module holds one operator that takes a DataFrame with a document id and
a text column; ``queries`` applies each of them to the ``documents`` table.
"""
