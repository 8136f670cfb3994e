"""Runnable jobs: each is a function of ``(spark, folder)`` over stored tables.

``folder`` holds the delivered feed as Parquet (``feed_rows``,
``feed_files``) and the stored warehouse (``dim_*``, ``fact_sales``), one
``<table>.parquet`` each.  Jobs that write put their output under the
session's shared checkpoint folder.
"""
