"""Preparation of text corpora for language-model training.

Every module holds one operator over tables of documents or web pages, with a
general interface of its own, and a thin job of ``(spark, tables_dir)`` that
applies it to the stored tables.  Nothing else in the library imports this
subpackage.
"""
