"""End-to-end jobs. Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables (``queue_exports.parquet``,
``staff_volume.parquet``, ...). Jobs are lazy: nothing runs until the caller
writes or collects the result.
"""
