"""DataFrame-to-DataFrame operators and the writers of key-ranged tables."""
