"""Relational operators over mail tables (DataFrame -> DataFrame)."""
