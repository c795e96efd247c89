"""Audit operators: parameterised DataFrame-to-DataFrame transformations, one module per test."""
