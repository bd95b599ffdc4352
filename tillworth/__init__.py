"""Historical and predicted customer lifetime value on Apache Spark."""

__version__ = "0.1.0"
