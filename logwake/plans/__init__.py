"""Built-in queries: functions that take a SparkSession and a directory of input tables.

Where a query can be expressed in plain SQL, ``sql/<query>.sql`` provides a DuckDB reference
implementation, written for simplicity rather than scale. The tests compare the two results.
"""
