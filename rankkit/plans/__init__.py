"""Jobs over a data folder: each function takes (spark, data_dir), reads the
feeds it needs from ``<data_dir>/<table>.parquet`` and returns a DataFrame.
Jobs that write tables put them in new folders under the session's shared
work folder (see ``rankkit.config``)."""
