"""Generic DataFrame operators that are independent of the logs and tolerate skew (a third of the rows on one key)."""
