"""tallyspark: daily retail sales consolidation on Apache Spark.

The library reads a retailer's customer export, its daily order files and the
refund history, keeps the paid orders of active customers, sets aside
negatively priced order lines, computes gross and net revenue per order and
publishes summaries by day, city and channel.  Everything is expressed with
the DataFrame API so that Catalyst and adaptive execution choose the physical
plan; the same code runs one day or a whole backfill.

Sub-packages:

* ``sources``   - typed readers for the input tables and the raw JSON day files
* ``functions`` - column expressions shared by the operators
* ``operators`` - DataFrame-to-DataFrame building blocks and reports
* ``plans``     - the batch jobs: daily run, backfill, reruns, exports, history
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
