"""I/O for raw inputs, stored tables, the catalog, job journals and scratch storage."""
