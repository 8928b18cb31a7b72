"""Runnable jobs. Each takes a SparkSession and the folder holding the input tables
(``<name>.parquet``), writes what the job writes, and returns its result DataFrame."""
