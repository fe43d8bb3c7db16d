"""Customer pricing program events and the tables derived from them."""
