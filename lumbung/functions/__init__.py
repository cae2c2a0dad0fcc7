"""Column expressions shared by operators: tokenizers, JSON codecs, strict time parsing."""
