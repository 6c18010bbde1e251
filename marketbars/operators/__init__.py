"""Generic DataFrame operators shared across jobs, with no vendor- or mart-specific logic."""
