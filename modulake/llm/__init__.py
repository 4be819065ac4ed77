"""Preparation of text corpora for language-model training: counting, filtering, deduplication,
mixing and tokenization of documents.

Every operator takes DataFrames and returns a DataFrame; column names are parameters. Operators
read only the columns they name, so extra columns never clash, and a null text counts as empty.
"""
