"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general function over DataFrames with its
parameters, whose docstring states what odd input gives. ``queries`` applies
each operator to the stored tables with production parameters.
"""
