"""Readers for the raw and stored tables, with explicit schemas."""
