"""Data quality jobs: feed validation, coverage reporting and repair."""
