"""Storage-agnostic operators that take DataFrames and return DataFrames."""
