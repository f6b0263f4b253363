"""driftwatch: drift monitoring for many labelled numeric streams, on Spark.

Layout:
  sources/    readers and writers: table loading, archive cleaning, feed decoding, uploads
  functions/  column expressions: number parsing, divergences, binning
  operators/  DataFrame-in, DataFrame-out building blocks: numbering, histograms,
              rolling statistics, finite-state scans
  plans/      the monitoring jobs, each a function of (spark, tables_dir)
  streaming/  the same jobs as Structured Streaming queries with checkpointed state
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
