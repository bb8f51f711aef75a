"""spokewise: bike-rental analytics and data-maintenance jobs on Spark DataFrames.

Sub-packages:
  sources    -- read and write the rental tables (Parquet, JDBC) with declared schemas
  functions  -- column expressions shared by the jobs (fine defaults, patterns, paging)
  operators  -- fines, rental joins and filters, fleet listings, integrity checks,
                payment hierarchy walks and cascades
  plans      -- composite jobs: the rental report and search, batch loads, catalog changes
  streaming  -- the rental load as a resumable Structured Streaming query
  jobs       -- one function per job taking (spark, tables_dir)
"""

__version__ = "0.1.0"
