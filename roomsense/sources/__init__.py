"""Readers for landed feed tables, object-store files and topic streams."""
