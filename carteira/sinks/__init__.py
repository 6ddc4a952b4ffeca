"""sinks of carteira."""
