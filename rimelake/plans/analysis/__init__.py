"""Extracts, reconciliations and data profiling queries for analysts."""
