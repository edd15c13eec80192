"""Operations for preparing text corpora for language model training.

Each module holds one operation on DataFrames and a ``run_`` function that
applies it to the tables of a data folder.
"""
