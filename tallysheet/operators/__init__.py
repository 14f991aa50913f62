"""Relational operators, grouped by business area.  Each takes and returns DataFrames."""
