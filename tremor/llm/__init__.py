"""Preparing text for language-model training: cleaning, scoring, deduplicating
and mixing document tables.

Every module holds one operator with its own parameters and, at its end, a job
``name(spark, tables_dir)`` that applies it to a folder of tables.
"""
