"""Storage access: catalog tables, CSV files, SQL databases and shared working directories."""
