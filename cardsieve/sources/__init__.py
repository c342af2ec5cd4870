"""Data sources and sinks: tables, CSV exports, JSON requests, model folders and reports."""
