"""Jobs over the census, boundary, lot, storm and iceberg tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result lazily, except
where the job's purpose is to write a table: those write under the
session's work folder (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""
