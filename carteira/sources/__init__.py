"""sources of carteira."""
