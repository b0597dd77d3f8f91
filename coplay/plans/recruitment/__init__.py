"""Contact lists and invitations."""
