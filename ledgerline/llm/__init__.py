"""Operators for preparing text corpora for model training.

Every operator is a function from DataFrames to a DataFrame. Texts are always read whole,
candidate search covers every row, and nothing that grows with the corpus passes through
the driver. ``queries`` runs the operators over a folder of tables.
"""
