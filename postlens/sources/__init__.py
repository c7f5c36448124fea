"""Readers and writers of the workload's inputs and outputs."""
