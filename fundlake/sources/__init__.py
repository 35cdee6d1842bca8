"""Readers for landed tables, sinks, and the NAV feed fetch and parse jobs."""
