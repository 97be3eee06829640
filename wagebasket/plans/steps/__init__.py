"""Intermediate results and diagnostic reports for tracing study results back to the source data.

Each job applies one operator to the full tables, so the jobs also serve as usage examples.
"""
