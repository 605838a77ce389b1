"""Readers and writers for the ticket tables."""
