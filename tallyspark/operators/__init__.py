"""Reusable warehouse operators, free of business column names."""
