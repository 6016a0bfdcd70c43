"""Column -> Column building blocks: parsing, rounding, clock, classes, display."""
