"""Customer movement between shops and within a shop."""
