"""Preparation of text and embedding corpora for model training.

Each module holds one operator: a function from DataFrames to a DataFrame, made to run on
corpora whose hottest source, key or group of copies may hold a third of all rows.
``queries`` applies every operator to a folder of corpus tables.  Nothing else in the
library depends on this package.
"""
