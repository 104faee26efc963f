"""The queries: one function per question asked of the yearly lists."""
