"""Generic DataFrame operators for tables of keys, periods and values.

Operators take column names as arguments and contain no food or wage domain logic. Column names must
be plain identifiers, and names that start with an underscore are reserved for internal use.
"""
