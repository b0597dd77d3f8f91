"""Transform the platform's key/value logs into typed events and per-game tables."""
