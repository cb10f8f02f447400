"""End-to-end jobs over a folder of service tables.

Every function here takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame (jobs with side effects - written
tables, stores - run those writes first and return what they wrote).
"""
