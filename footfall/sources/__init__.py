"""Sources: landed CSV files, the event table, stored tables."""
