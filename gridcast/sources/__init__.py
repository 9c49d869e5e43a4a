"""Readers for the input tables and stores for what the jobs produce."""
