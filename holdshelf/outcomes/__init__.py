"""Hold outcomes, derived from two dated snapshots and the log of closures between them."""
