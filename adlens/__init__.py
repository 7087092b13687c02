"""adlens: ad-funnel analytics, segmentation and click prediction on Spark.

Every job is a function from DataFrames to DataFrames. Sub-packages:

- ``sources``: declared-schema readers, stamped snapshots and catalog tables.
- ``functions``: column expressions (time parsing, cyclic encodings, tags, ratios, hashing).
- ``operators``: the building blocks (ingest, enrich, splits, rollups, reports,
  encoders, clustering, models, attributions).
- ``plans``: end-to-end stages composed from the operators.
- ``streaming``: Structured Streaming versions of the ingest and funnel jobs.
"""

__version__ = "0.1.0"
