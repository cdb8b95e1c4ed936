"""Reports: short compositions of operators over the raw tables.

Each report function takes ``(spark, root)``, where ``root`` is the folder
holding the raw Parquet tables, and returns a lazy DataFrame.  The
``*_SQL`` constants beside them state the same result in plain SQL over
tables registered under their own names; the tests compare the two.
"""
