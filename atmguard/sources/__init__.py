"""Sources: landed topic tables, the archive, and live topic readers."""
