"""quarry: analytics and warehouse-loading jobs expressed as Spark DataFrame plans.

Subpackages:
  sources    readers and writers (dump files, CSV/JSON/XML, Parquet tables)
  functions  column expressions (text cleaning, dates, arrays)
  operators  reusable DataFrame-in, DataFrame-out building blocks
  plans      end-to-end reports and loads, one module per workload
  streaming  file-arrival and change-feed jobs on Structured Streaming
"""

__all__ = ["session"]
