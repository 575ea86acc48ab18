"""Questions put to the catalogue. Each runs on raw sources or on a built catalogue."""
