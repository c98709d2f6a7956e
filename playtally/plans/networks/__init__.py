"""Viewing metrics by site network, with point-in-time labels from the network archive."""
