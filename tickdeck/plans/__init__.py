"""Complete jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding the stored tables (``ticks.parquet``,
``ticker_frames.parquet`` ...). Jobs that must persist their result write it
under the session's checkpoint folder and return the table read back.
"""
