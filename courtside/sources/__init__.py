"""Readers for landed inputs and stored results, all with declared schemas."""
