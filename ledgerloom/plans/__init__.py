"""Whole jobs composed from operators, each runnable on a session and a data folder."""
