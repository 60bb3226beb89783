"""Column expressions for missing values, numeric casts, dates, random sampling and CSV parsing."""
