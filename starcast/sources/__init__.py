"""Readers and writers for rating and prediction CSV files, typed tables and versioned tables."""
