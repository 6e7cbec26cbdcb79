"""Operators that prepare documents for language-model training.

Each module holds one operator; ``queries`` applies them to whole tables. All
operators take a DataFrame of documents and the names of its id and text
columns, read no other column, and return their own columns beside the id, so
extra columns never clash with theirs. A null text counts as an empty one.
"""
