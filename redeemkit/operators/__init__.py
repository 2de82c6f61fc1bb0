"""Reusable DataFrame operators (lazy; none collects data to the driver)."""
