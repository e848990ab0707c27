"""Jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the service's tables as ``{name}.parquet``.  Jobs that
must leave tables behind (ingestion, training, documents) also write them
below the session's checkpoint folder or to paths given as arguments.
"""
