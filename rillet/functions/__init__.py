"""Column-level helpers: clock arithmetic, exact sums, text and payload decoding."""
