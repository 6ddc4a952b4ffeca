"""operators of carteira."""
