"""SCD Type 2 history utilities: point-in-time snapshots, change logs, city periods and repairs."""
