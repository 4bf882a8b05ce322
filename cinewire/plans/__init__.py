"""The jobs: each is a function of DataFrames, plus a ``*_job(spark, folder)`` that reads its tables."""
