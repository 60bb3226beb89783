"""I/O for lake directories, CSV files, the SQL catalog and cloud storage."""
