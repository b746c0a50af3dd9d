"""DataFrame-to-DataFrame operators over parsed pages and snapshot rows."""
