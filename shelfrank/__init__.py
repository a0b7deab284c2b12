"""Daily product recommendations for advertisers, computed with PySpark."""

__version__ = "0.1.0"
