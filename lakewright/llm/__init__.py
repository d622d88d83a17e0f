"""Operators that turn raw documents into training data for language models.

Unless documented otherwise, each operator takes a DataFrame and returns the same rows with
additional columns. Output columns overwrite input columns of the same name. All other columns pass
through unchanged, regardless of name. Empty input produces an empty result.
"""
