"""Operators that prepare text corpora for language-model training, as Spark jobs.

Each module holds one operator with its general interface and a thin job function
``(spark, tables_dir)`` that applies it to a whole table.
"""
