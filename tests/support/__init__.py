"""Test helpers: result comparisons, synthetic data, and a row-by-row reference implementation of the warehouse."""
