"""Wage analyses: declines, levels and purchasing power."""
