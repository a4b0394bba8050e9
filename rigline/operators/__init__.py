"""Generic DataFrame operators with no drying-specific logic; column names are passed as arguments."""
