"""Column expressions for the wire formats: JSON, timestamps, outcomes and rejection messages."""
