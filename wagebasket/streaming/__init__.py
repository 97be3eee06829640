"""Stored results that are updated incrementally as source files arrive.

Records can arrive years late and must still be counted, so this package uses no watermarks and
never drops late data.
"""
