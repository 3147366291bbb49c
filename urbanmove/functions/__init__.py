"""Column expressions: event-time parsing, numeric casts, distance, calendar."""
