"""Reusable DataFrame transformations. None of them reads from or writes to caller-supplied paths."""
