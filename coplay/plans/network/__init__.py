"""The network game's intermediate and analysis tables."""
