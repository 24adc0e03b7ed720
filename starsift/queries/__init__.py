"""Predefined queries that take ``(spark, data_dir)``, where ``data_dir`` holds the tables in ``sources.tables.SCHEMAS``.

Unless documented otherwise, queries use only valid ratings (0.5 to 5 stars) and do not deduplicate rows. Queries that
run a job write its output to a scratch directory; ``plans`` and ``streaming`` expose the same jobs with configurable
paths. Each module has a matching ``*_sql`` module that defines the expected results in DuckDB SQL.
"""
