"""Reusable DataFrame operators: ranking, report selection, graphs, clustering, sketches."""
