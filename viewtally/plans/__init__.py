"""End-to-end jobs over a warehouse folder; each takes (spark, base_dir)."""
