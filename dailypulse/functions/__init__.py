"""Column expressions: event dates, guarded ratios, relative changes and number formats."""
