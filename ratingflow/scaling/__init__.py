"""Skew-resistant joins, ranking and pair generation for tables with hot keys."""
