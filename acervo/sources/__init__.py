"""Readers and writers for the landed tables and run outputs."""
