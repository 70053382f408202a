"""Generic DataFrame transformations that work with any table schema and key."""
