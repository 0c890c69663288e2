"""Entry points that run each job on a data directory, all taking ``(spark, data_dir)``.

Each module has a ``<module>_sql`` counterpart with reference queries in plain DuckDB SQL, without
the scalability optimizations. The tests compare their results.
"""
