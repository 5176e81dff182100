"""Ready-made jobs over the raw tables of a data folder.

Each job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and returns a
DataFrame; jobs that write results put them in a fresh folder under ``spark.checkpoint.dir``.
Parameters have defaults and can be passed by keyword.
"""
