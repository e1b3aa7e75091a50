"""Column expressions implementing the business rules for dates, prices and tracker keys."""
