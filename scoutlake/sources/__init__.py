"""Reading tables and logs, appending to logs, and writing exports."""
