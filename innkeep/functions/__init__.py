"""Column expressions: dates and stay lengths, hotel messages, report lines."""
