"""Retail analytics on Spark.

Composable DataFrame jobs for two retail data sets: a grocery order log
(orders, order lines, products, aisles, departments) and a fashion shop
(transactions, customers, articles, article images).  Every function takes
and returns Spark DataFrames or Columns, so the work stays distributed and
Catalyst plans it end to end.

Sub-packages:

* ``sources``   - table schemas, readers and writers, output folders
* ``functions`` - column expressions (date parsing, id padding, label codes)
  and the image codec helpers
* ``operators`` - DataFrame-to-DataFrame building blocks per domain
* ``plans``     - whole jobs, each a function of ``(spark, tables_dir)``
* ``streaming`` - Structured Streaming forms of the transaction and image jobs

``python -m retailflow --list`` names every job; ``python -m retailflow JOB
TABLES_DIR`` runs one.
"""

__version__ = "0.1.0"
