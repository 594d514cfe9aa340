"""Deadlines, durations and backlogs of back-office work, in business days."""
