"""Column expressions for text parsing and formatting, UTC time, seeded random values and nearest-centroid lookup."""
