"""Backlog analytics by age, branch, patron and co-held titles."""
