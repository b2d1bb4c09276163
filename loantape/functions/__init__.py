"""Column expressions shared by every plan: parsing, banding, ratios, formats."""
