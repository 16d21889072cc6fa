"""Readers for the raw tables and text layouts, and the sinks that write results."""
