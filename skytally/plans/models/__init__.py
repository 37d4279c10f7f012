"""Fitted models: climate types, annual cycles, sensor relocation detection, and predictions."""
