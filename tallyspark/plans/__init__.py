"""Warehouse models composed from the operators: silver, gold, marts, checks."""
