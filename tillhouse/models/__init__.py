"""Models trained on warehouse data using Spark aggregations and MLlib."""
