"""Scalar functions: calendar parts, measures and text normalisation."""
