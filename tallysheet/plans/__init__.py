"""End-to-end jobs over a folder of tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with explicit schemas, composes operators with the default
parameters of the business (the first quarter of 2024, branch 1, and so on)
and returns the result DataFrame.  Jobs that write tables put them under the
session's shared folder (``spark.checkpoint.dir``).
"""
