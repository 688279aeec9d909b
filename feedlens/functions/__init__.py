"""Column expressions shared by the operators: dates, ratios, hashes and test statistics."""
