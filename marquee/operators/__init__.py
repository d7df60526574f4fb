"""Table-agnostic operators the reports are composed of."""
