"""Typed readers, validation with quarantine, and writers."""
