"""Zone jobs and reports: DataFrame functions plus ``(spark, root)`` entry points.

Each job has a pure function over DataFrames (``clean_orders(orders)``) and
an entry point that reads the raw tables from a folder, runs the job and, for
zone tables, writes and reads back its table (``clean_orders_job``).
"""
