"""Reusable DataFrame transformations: cleaning, newest version per key, top rows per group,
shares of a whole-table total, working-day calendars and as-of lookups."""
