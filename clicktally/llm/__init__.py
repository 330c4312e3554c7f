"""Operators that prepare text corpora for training language models.

Every module holds one operator, and the jobs ``(spark, data_dir)`` that apply it
to whole tables.  Nothing outside this subpackage imports it.
"""
