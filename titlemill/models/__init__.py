"""Regression on Spark: splitting, encoding, fitting, diagnostics and scoring."""
