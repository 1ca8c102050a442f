"""Column expressions: log time parsing, JSON line fields, UTC calendar, labels."""
