"""Preparing text corpora for language-model training.

Each module holds one operator that takes a DataFrame and returns a DataFrame;
``jobs`` applies them to the tables of a folder. Nothing else in the package
imports this subpackage.
"""
