"""Readers and writers: raw extracts in, curated tables and dashboard artifacts out."""
