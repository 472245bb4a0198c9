"""Jobs: each function reads the tables of one data folder and returns its result.

Every job takes `(spark, data_dir)` and returns a DataFrame; jobs that write
tables or models put them below the session's work folder.
"""
