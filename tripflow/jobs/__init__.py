"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a Spark session and the folder holding ``<table>.parquet``
files, reads the tables it needs and returns a DataFrame. Jobs that can be
stated in SQL carry that SQL beside them as a constant named for what it
computes; the tests compare both.
"""
