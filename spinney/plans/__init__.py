"""Batch jobs and reports composed from the operators.

Functions that take ``(spark, data_dir)`` read the Parquet tables in that directory. Those that also
take ``output`` write auxiliary tables under it, or under a new shared directory if it is omitted.
Each ``*_sql`` module reproduces the results of its sibling module in DuckDB SQL; the tests compare the two.
"""
