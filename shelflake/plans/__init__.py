"""Jobs: the Bronze, Silver and Gold stages, the end-to-end pipeline, and the named queries.

Each query function takes ``(spark, folder)``, where ``folder`` holds the input tables as
``<name>.parquet``, and returns a DataFrame.  Jobs that write a lake put it in a fresh folder under
the session's ``spark.checkpoint.dir``.
"""
