"""Column builders and the small per-page HTML helper."""
