"""Jobs composed from the operators: the feature, label and training jobs,
the end-to-end workflow, and one `(spark, tables_dir)` function per query,
each beside the SQL statement that states its answer where one exists."""
