"""Readers and writers for the bakery's source formats and targets."""
