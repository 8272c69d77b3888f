"""barworks: price-bar warehousing, technical indicators and moving-average strategy research on Spark.

Every operator is a plain function from DataFrames to DataFrames, keyed by ``symbol`` and ordered by
``date``, so one job covers any number of symbols and the work spreads across a cluster by symbol.
"""

__version__ = "0.1.0"
