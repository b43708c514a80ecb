"""Column expressions shared by the metrics: reporting periods, code matching, percent change."""
