"""Reporting jobs that join, aggregate, browse and export tables."""
