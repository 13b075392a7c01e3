"""Report jobs over the review table: each is a DataFrame transform plus a loader.

Every ``*_job(spark, data_dir)`` reads the tables it needs from a data folder
and returns the report as a lazy DataFrame; nothing runs until it is written
or collected.
"""
