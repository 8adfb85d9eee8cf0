"""I/O for Parquet tables, CSV files, the warehouse and scratch space."""
