"""Readers for the export tables, the landing listing and call-centre responses."""
