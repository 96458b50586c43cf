"""Built-in jobs: functions that take a SparkSession and the input table directory.

Each returns a DataFrame. Jobs that also write output take an `output_dir`, managed as a `Store`,
which defaults to a new directory under `spark.checkpoint.dir`.

Each module's companion `<module>_sql` holds reference implementations in plain DuckDB SQL, not
optimized for scale. The tests verify job results against those queries.
"""
