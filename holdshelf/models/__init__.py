"""Machine learning models for holds data. Each trains on aggregates, never on individual holds."""
