"""Table scans, text-file sources and the file sinks that pair with them."""
