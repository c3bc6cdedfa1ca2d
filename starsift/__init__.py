"""Product-review analytics and recommendations on Apache Spark."""

__version__ = "0.1.0"
