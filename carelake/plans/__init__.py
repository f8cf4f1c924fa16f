"""Jobs over the delivery, metric and infection tables; each ``*_job(spark, data_dir)`` returns a DataFrame."""
