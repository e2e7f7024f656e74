"""Jobs: operators wired together over the input tables.

Every ``run_*`` function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with declared schemas and returns a DataFrame. Jobs that must persist a table
write it below a fresh folder of the session's ``spark.checkpoint.dir`` and return the table
as read back, so the result reflects what was stored.
"""
