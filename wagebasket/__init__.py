"""Wage, food price and GDP analytics on Spark.

``sources`` reads and writes tables, ``functions`` and ``operators`` provide reusable
transformations for keyed time series, ``plans`` contains the batch analyses, and ``streaming``
updates results incrementally as new rows arrive.
"""

__version__ = "0.1.0"
