"""Scheduled jobs composed from the operators: quality scorecard, drift
monitor, feedback collection, performance tracking, training and reports."""
