"""End-to-end jobs. Each ``*_query(spark, base)`` reads the tables under
``base`` and returns the job's DataFrame; the functions they wrap take
DataFrames so they can be reused on any source."""
