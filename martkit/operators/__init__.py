"""Generic transformations parameterised by column name, with no banking-specific logic."""
