"""Warehouse datasets composed from the operators, as DataFrame -> DataFrame functions."""
