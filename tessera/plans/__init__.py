"""End-to-end jobs. Each public query function takes ``(spark, data_dir)`` and returns a DataFrame.

SQL constants beside a query state the same result in portable SQL over the source
tables (registered as views under their own names); the test suite compares the two.
"""
