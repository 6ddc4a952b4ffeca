"""streaming of carteira."""
