"""Reusable DataFrame operators: keyed filters, counts, ranking, per-file joins
and the chunked scan that joins CSV lines into records."""
