"""Operators that prepare text and vector corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to whole tables.  Models are fitted by the operators themselves
on bounded samples; everything counted or compared covers all rows.
"""
