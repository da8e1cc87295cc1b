"""Carbon-monoxide alerting for a network of sensor stations, on Spark tables and streams."""

__version__ = "0.1.0"
