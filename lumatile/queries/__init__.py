"""Predefined queries over a directory of raw tables: `query(spark, data_dir) -> DataFrame`.

Each query runs an operator or a job over full tables with its standard parameters. Any output is
written to a new location in the session's shared directory. Each `<name>_sql` module provides
equivalent DuckDB SQL, which the tests use as a reference.
"""
