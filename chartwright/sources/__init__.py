"""I/O for CSV deliveries, Parquet tables, the versioned warehouse and scratch space."""
