"""Preparing text corpora for training: filtering, de-duplication, mixing, tokens."""
