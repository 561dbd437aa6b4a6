"""Shop footfall analytics on PySpark, based on wireless probe logs."""

__version__ = "0.1.0"
