"""Built-in jobs for a mobile operator's subscriber tables.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs only select tables and settings,
and delegate the computation to the generic operators. The `*_sql` modules provide independent
reference queries in DuckDB SQL, which the tests compare against the job results.
"""
