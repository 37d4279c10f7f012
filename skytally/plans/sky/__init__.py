"""Analyses of weather descriptions: clear days, frequent conditions and condition transitions."""
