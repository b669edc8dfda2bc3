"""Order and inventory analytics for wholesalers, as PySpark jobs."""

__version__ = "0.1.0"
