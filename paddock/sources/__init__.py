"""Readers of landed feed data and sinks that store tables."""
