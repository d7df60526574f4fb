"""Column expressions shared by the reports: list tokens, strict number parsing, text keys."""
