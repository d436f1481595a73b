"""Preparation of text corpora and embeddings for model training.

Each module holds one operator as functions on DataFrames; ``queries`` applies
them to the tables of a data folder.
"""
