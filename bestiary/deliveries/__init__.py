"""Jobs that process CSV files delivered after the initial catalogue build."""
