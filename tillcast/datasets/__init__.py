"""Training and test sets: class balancing, imputation, export and data quality checks."""
