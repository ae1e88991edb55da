"""Skew-resistant joins, rankings, timelines and graphs that stay distributed when one key holds a third of all rows."""
