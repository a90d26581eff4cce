"""Purchase recommendations and what-if analysis based on the ratio reports."""
