"""Whole jobs over a folder of input tables.

Each public function takes a ``SparkSession`` and the folder that holds the
input tables as ``<name>.parquet`` and returns the job's result DataFrame.
"""
