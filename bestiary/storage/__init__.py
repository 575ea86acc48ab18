"""Storage layer for published tables and scratch space on a shared file system."""
