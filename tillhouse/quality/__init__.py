"""Data quality checks for rejected, ignored, duplicated or lost rows in loads, merges and marts."""
