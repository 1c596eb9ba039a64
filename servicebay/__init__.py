"""Analytics for a chain of vehicle workshops: cleaning, demand, churn and customer value on Spark."""

__version__ = "0.1.0"
