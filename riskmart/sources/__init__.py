"""I/O for reading raw tables and models and publishing results."""
