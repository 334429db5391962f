"""saleslake: layered retail-sales processing on Spark.

Raw order-feed rows become a typed, validated bronze table, a cleaned and
deduplicated silver table and gold KPI tables; reports, data-quality audits,
period loads and streaming ingest are built on top.  Every operator is a lazy
``DataFrame -> DataFrame`` transform so Catalyst can push filters and prune
columns down to the Parquet scan; jobs in :mod:`saleslake.plans` add the
writes.
"""

__version__ = "0.1.0"
