"""Sources and sinks: the stage of CSV files, the raw line table, and versioned table storage."""
