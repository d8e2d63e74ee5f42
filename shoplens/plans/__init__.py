"""Jobs: each function takes ``(spark, data_dir)``, reads the raw tables it
needs from ``data_dir`` and returns the report as a DataFrame (sinks also
publish their output under the cluster's shared folder)."""
