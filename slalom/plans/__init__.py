"""End-to-end jobs over a folder of roster tables.

Each public function takes ``(spark, base)`` where ``base`` is a folder holding
``<table>.parquet`` datasets, and returns the job's result as a lazy DataFrame.
Functions that also write tables take an output folder as well.
"""
