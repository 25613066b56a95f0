"""Column-level building blocks: key ranges, field paths and the tagged JSON codec."""
