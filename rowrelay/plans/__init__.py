"""Built-in jobs for a customer and stock feed. Each is a function of (spark, data_dir).

`data_dir` holds the Parquet tables named in `inputs`. A job writes its tables, logs and stream
checkpoints to a new directory under `spark.checkpoint.dir` and returns its result as a DataFrame.
"""
