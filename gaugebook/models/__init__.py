"""Models trained on the archive. Features are built with DataFrame operations and scored as column expressions."""
