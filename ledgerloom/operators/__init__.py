"""Bulk DataFrame operators over the network's validated tables."""
