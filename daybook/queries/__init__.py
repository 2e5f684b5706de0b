"""Predefined queries that run every job and report against a directory of input tables.

Each query takes ``(spark, sf_dir)``, where ``sf_dir`` is a directory that ``InputTables`` can
read. Queries that write tables build them in a temporary lake under ``spark.checkpoint.dir``.
The ``*_sql`` modules provide equivalent DuckDB SQL for the tests to compare against.
"""
