"""Whole jobs: read a data folder, chain the operators, write or return the results."""
