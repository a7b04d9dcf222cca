"""Ready-made jobs: each takes ``(spark, data_dir)`` plus optional parameters and returns a DataFrame.

``data_dir`` is the folder holding the stored tables as ``<name>.parquet``.
"""
