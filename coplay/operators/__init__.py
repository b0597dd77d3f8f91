"""DataFrame-to-DataFrame operators. Each handles any number of sessions or people at once."""
