"""Jobs over stored tables, one function per query taking (spark, data_dir),
and the SQL statements that state their results."""
