"""The analyses, one DataFrame function each, grouped by subject."""
