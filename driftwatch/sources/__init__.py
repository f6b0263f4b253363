"""Readers and writers for the monitor's inputs and outputs."""
