"""Operators for preparing text corpora for language-model training.

Each module holds one operator on plain DataFrames; ``jobs`` applies them
to a folder of tables.  Every operator selects the columns it names and
leaves the rest alone, so extra columns of its input never clash with its
own.  Intermediate tables are written below ``spark.checkpoint.dir`` (see
``store``), so a lost executor costs a re-read, not a recomputation.
"""
