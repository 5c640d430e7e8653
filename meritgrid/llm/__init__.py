"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``jobs`` has the ``(spark, data_dir)`` functions
that apply them to whole tables. Nothing outside this subpackage imports it.
"""
