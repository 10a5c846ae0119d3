"""Column-level helpers: text keys and widths, JSON parsing and extraction."""
