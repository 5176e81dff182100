"""Readers of raw tables and text files, and text sinks."""
