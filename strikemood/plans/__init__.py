"""Batch jobs.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that also
write tables take ``output_dir``. Each ``*_sql`` module is a DuckDB SQL reference implementation of
the corresponding job module, and the tests compare their results.
"""
