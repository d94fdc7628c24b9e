"""Readers for stored order data and writers for results."""
