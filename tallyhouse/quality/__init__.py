"""Data quality checks for raw lake data and the warehouse tables built from it."""
