"""Column expressions shared by all jobs (no actions, no UDFs)."""
