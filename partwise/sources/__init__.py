"""Data sources and sinks: datasets, delimited files, deliveries and exports."""
