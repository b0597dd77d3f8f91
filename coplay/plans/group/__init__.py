"""The group game's analysis tables, final networks and identity ratings."""
