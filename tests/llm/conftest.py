"""The corpus operators' tests use the shared fixtures of the folder above."""
