"""Built-in jobs for a billing database's change tables.

Each job is a function that takes a SparkSession and the input directory and returns a DataFrame.
Jobs that write output also take ``out_dir``. Each module has a companion ``<module>_sql`` with the
DuckDB reference queries that its jobs are tested against.
"""
