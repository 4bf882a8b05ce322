"""Preparing documents as training data for language models.

One module per operator, each a function from DataFrames to a DataFrame;
``jobs`` reads the tables of a folder and runs them.
"""
