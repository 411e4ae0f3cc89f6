"""tallyspark: operational reporting and applied data science as Spark DataFrame jobs.

The package turns the raw tables of a campus points, coupon and campaign platform
(plus captured monitoring payloads, embeddings and product reviews) into settlement
reports, outboxes, metric points, statistics and models. Every job is a function
``(spark, root, **params) -> DataFrame`` where ``root`` is the folder that holds
the input tables as ``<name>.parquet``.
"""

__version__ = "0.1.0"
