"""Structured Streaming loads of the review, check-in and tip sources."""
