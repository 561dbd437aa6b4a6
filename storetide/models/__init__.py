"""Machine learning and inference models. Features are built from aggregates, and training runs on Spark."""
