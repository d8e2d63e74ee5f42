"""Preparation of text corpora for language-model training.

Each module holds one operator: chat formatting, benchmark decontamination,
near-duplicate joins, subword encoding, language identification, personal
data, nearest-neighbour search, sharding, main-text extraction and
language-model scoring. Operators take and return DataFrames; functions that
take ``(spark, data_dir)`` apply an operator to a stored table.
"""
