"""Preparing text corpora for language-model training, as Spark jobs.

Nothing else in the library imports this package.  Every operator takes and
returns DataFrames; ``queries`` holds one job per operator over a folder of
tables.
"""
