"""Temporal jobs: change history, validity periods and hierarchies."""
