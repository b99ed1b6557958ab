"""Column builders: text cleaning, number parsing, calendar flags and forecast formulas."""
