"""The user-facing tools: copy, import, export and pre-split of key-ranged tables."""
