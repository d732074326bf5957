"""Operators that turn raw text collections into training data.

Each module holds one operator on DataFrames; ``queries`` applies each of them to whole tables.
"""
