"""Jobs taking ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet`` per table.

``log_jobs`` parse and count the click log, ``count_table_jobs`` load, merge and
serve the stored count tables, ``archive_jobs`` write and read the cell
archive, ``queue_jobs`` decode and backfill message-queue records,
``text_jobs`` count words, and ``warehouse_jobs`` run the small table queries.
"""
