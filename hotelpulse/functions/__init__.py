"""Column expressions shared by every job: parsing, cleaning, tokens, messages."""
