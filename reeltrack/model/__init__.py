"""The report model: gold tables exposed under their report names, with calculated columns, calendars and measures."""
