"""Inputs and outputs: staged module tables, module files (SQLite, ZIP) and published tables."""
