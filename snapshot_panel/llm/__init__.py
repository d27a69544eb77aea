"""Operators that prepare text corpora for training language models.

Each module holds one operator: DataFrame in, DataFrame out, with a thin job
function taking (spark, folder) that applies it to a whole stored table.
"""
