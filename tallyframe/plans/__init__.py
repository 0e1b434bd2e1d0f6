"""Whole jobs: the warehouse build and the reports over extracts and warehouse.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
raw extract tables, and returns a DataFrame.
"""
