"""Models fitted to the sales history using Spark aggregations or MLlib."""
