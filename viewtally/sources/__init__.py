"""Reading landed tables and day files, and writing report exports."""
