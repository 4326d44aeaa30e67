"""Column expressions for dates and periods, numeric cleaning, and least-squares regression."""
