"""DataFrame operators over the ticket tables."""
