"""Batch analyses.

In each package, the topic modules define DataFrame transformations, ``jobs`` runs them on a
directory of source tables, and ``sql`` provides independent implementations for cross-checking.
"""
