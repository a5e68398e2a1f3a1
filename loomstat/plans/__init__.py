"""End-to-end jobs over named tables: each takes a session and the folder of
Parquet tables (and, where it writes files, an output folder) and returns a
DataFrame."""
