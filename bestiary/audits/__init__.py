"""Read-only jobs that say what is wrong with the sources or missing from the catalogue."""
