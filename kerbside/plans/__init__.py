"""End-to-end jobs over a folder of input tables.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with their declared schemas, and returns a DataFrame.  Jobs
that also write (tables, models, files) write under
``kerbside.session.work_dir(spark)``.
"""
