"""Readers and writers for the programme's versioned tables."""
