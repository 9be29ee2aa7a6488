"""Tools for working at cluster scale that know nothing about banking: skew, ranking and shared storage."""
