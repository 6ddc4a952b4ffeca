"""plans of carteira."""
