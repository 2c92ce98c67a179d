"""Jobs and reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write data also take ``output``. If it is omitted, they write to temporary storage that lasts until
the application ends.
"""
