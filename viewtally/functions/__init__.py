"""Column-level building blocks: categories, day keys and JSON-line parsing."""
