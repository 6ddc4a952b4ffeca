"""functions of carteira."""
