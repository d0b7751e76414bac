"""Shared Column expressions for exact ratios, correlations and lookups."""
