"""Sales reports. All of them use the definition of a sale in ``reports.sales``."""
