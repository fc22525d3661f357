"""Column expressions: text, dates, money, network addresses, encodings and masks."""
