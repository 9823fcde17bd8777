"""Models trained on warehouse tables. All use the full dataset, pre-aggregated in Spark."""
