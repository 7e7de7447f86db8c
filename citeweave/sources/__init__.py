"""Readers for catalog tables and raw input files, and storage for results."""
