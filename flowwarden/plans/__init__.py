"""End-to-end jobs. Each job function takes ``(spark, data_dir, **parameters)``, reads the
tables it needs from ``data_dir`` and returns a DataFrame."""
