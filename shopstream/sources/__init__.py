"""Readers for the sales topic, CSV export lines and workbooks."""
