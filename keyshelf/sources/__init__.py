"""Readers for key-ranged document tables and landed JSON-lines files."""
