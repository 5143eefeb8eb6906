"""Readers, writers and landing jobs for the three stores."""
