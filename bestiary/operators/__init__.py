"""DataFrame operators that know nothing about the catalogue."""
