"""Marketing analytics on Spark: ad-platform exports and store orders to channel, blended
and cohort marts, reports and data-quality checks."""

__version__ = "0.1.0"
