"""Quillstone: a retail sales lakehouse, its data-quality checks, drift monitoring
and classifier lifecycle, written as Spark DataFrame jobs.

Layout:

* ``sources``   – reading landing JSON, CSV snapshot trees and the lakehouse tables.
* ``functions`` – column expressions shared by many jobs (money rounding, regex anchors,
  Kolmogorov–Smirnov probabilities).
* ``operators`` – DataFrame → DataFrame building blocks (cleaning, upsert, marts,
  quality rules, drift statistics, model training and scoring).
* ``plans``     – runnable jobs that wire operators to tables; each takes a SparkSession
  and the folder that holds the input tables.
* ``streaming`` – Structured Streaming versions of the ingest, drift and scoring jobs.
"""

__version__ = "0.1.0"
