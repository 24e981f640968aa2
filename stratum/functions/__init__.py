"""Column functions: JSON documents, time values and registered user functions."""
