"""Structured Streaming jobs for the live service and its related tables and alerts."""
