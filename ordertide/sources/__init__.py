"""Readers for landed tables, API page responses and the order API."""
