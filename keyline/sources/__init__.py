"""Inputs: the landing zone tables, text files and committed keyed tables."""
