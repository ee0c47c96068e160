"""End-to-end batch jobs and queries over exported feeds."""
