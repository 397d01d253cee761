"""Readers and writers of the stored inputs, snapshots and outputs."""
