"""Lake and warehouse table definitions. These do not require a Spark session."""
