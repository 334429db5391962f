"""Jobs: layer builds, period loads and the ``(spark, tables_dir)`` entry points."""
