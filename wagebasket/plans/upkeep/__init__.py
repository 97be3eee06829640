"""Incrementally update stored tables with late-arriving rows and corrections.

Every step is idempotent and can resume after a failure at any point.
"""
