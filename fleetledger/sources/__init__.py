"""Reading, validating and storing the feeds, the saved state and the outputs."""
