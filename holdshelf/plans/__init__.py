"""Core transformations: the holds baseline, supply, counts and staff reports."""
