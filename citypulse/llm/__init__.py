"""Operators for preparing language-model training data.

Each module holds one operator that works on any DataFrame with the named columns; `queries.py`
applies them to a folder of tables. Nothing else in the package imports this subpackage.
"""
