"""Operators that prepare training data for language models.

All operators follow three conventions. Null text is treated as an empty string. Duplicate rows are counted
separately. Added columns overwrite input columns with the same names; all other columns are preserved, regardless
of name.

Nothing else in the library imports this package.
"""
