"""Property-listing analytics on Spark: cleaning, market metrics, recommendations and valuation."""

__version__ = "0.1.0"
