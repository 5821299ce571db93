"""Entry points that run each job and report against a `Dataset`, taking ``(spark, data_dir)``.

Datasets are read-only. Jobs that write run in a scratch folder, on buckets and tables restored
from the dataset, and return the output read back from that folder.

Where a result can be expressed in SQL, the matching ``_sql`` module provides a DuckDB reference
query, and the tests compare the two.
"""
