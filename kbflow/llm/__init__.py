"""Operators that turn a document corpus into language-model training data.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies
each of them to the tables of one folder.
"""
