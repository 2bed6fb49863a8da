"""sandgrid: property-market data jobs on Spark.

Cleaning of sale valuations and rental listings, quality profiles and quarantines, rent and price
reports, monthly exchange rates and the rent index in nine currencies, merged stores, streaming
pipelines and models, all as DataFrame plans of built-in Spark functions.
"""

__version__ = "0.1.0"
