"""Jobs taking (spark, tables_dir) that read the tables and return a DataFrame, one per query."""
