"""Ready-to-run jobs over a folder of landed tables.

Each job takes ``(spark, tables_dir)``: a session and a folder holding the
Parquet tables ``topic_records``, ``syslog_lines``, ``ip_ranges`` and
``alert_store``. It returns a DataFrame; jobs that write tables or run
streams write below the session's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""
