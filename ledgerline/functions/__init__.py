"""Column expressions: line measures, safe ratios, dates, RFM scores, output typing."""
