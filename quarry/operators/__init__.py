"""Reusable DataFrame operators: de-duplication, integrity, graph and scans."""
