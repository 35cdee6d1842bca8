"""Reusable DataFrame -> DataFrame primitives."""
