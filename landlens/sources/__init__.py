"""Readers for the input tables, each with a declared schema."""
