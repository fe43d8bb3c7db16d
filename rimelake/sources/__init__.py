"""Readers for input tables and landed files, and the table store for job output."""
