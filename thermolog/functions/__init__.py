"""Column expressions shared by operators: UTC time arithmetic, envelopes, ids."""
