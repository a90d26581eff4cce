"""Read source tables and write results to folders and databases."""
