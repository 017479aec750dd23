"""Column-level helpers: text parsing, dates and number formatting."""
