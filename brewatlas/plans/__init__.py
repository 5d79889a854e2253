"""Named queries over a data directory.

Every public function in these modules takes (spark, data_dir) and returns a DataFrame. Where a query can be expressed
in plain SQL, the matching `_sql` module provides a DuckDB reference implementation, and the tests compare the two.
"""
