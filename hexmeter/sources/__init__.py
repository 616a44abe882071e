"""Reading staged files, and reading and writing tables."""
