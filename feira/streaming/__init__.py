"""Structured Streaming versions of the reports that must stay current while data arrives."""
