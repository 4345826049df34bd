"""Column expressions for numbers, dates, names and scores, plus a single-page HTML parser."""
