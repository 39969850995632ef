"""Column expressions: dates, text, numbers, JSON documents and page file names."""
