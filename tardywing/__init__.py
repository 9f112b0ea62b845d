"""Flight punctuality analytics on Apache Spark.

Package layers, from lowest to highest:

- ``functions``: column expressions for delays, dates and metric keys.
- ``operators``: DataFrame transformations such as cleaning, exact sampling and same-day pairing.
- ``sources``: CSV files, Parquet tables, the warehouse, databases and the metric store.
- ``reports``: punctuality, weather and data quality reports.
- ``models``: training, scoring and evaluation of delay classifiers.
- ``incremental`` and ``streaming``: tables that are updated as records arrive.
- ``plans``: end-to-end jobs that combine the layers, each called as ``job(spark, data_dir)``.
"""

__version__ = "0.1.0"
