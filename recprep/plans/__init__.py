"""Jobs and named queries built from the operators.

Every public query function takes ``(spark, source_dir)``, where
``source_dir`` holds the raw inputs as Parquet tables, and returns a
DataFrame. Jobs that must persist stage tables write them under a fresh
folder inside the shared checkpoint location.
"""
