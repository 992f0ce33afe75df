"""End-to-end jobs. Every public job takes ``(spark, data_dir)`` -- the folder holding the tables as
``<name>.parquet`` -- and returns a DataFrame; SQL constants beside a job state its result in plain
SQL over the same tables and serve as its test oracle."""
