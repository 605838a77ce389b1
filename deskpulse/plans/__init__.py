"""Jobs over a folder of stored tables, and multi-output runs."""
