"""Readers for input tables, raw files, provider replies, settings and relational databases."""
