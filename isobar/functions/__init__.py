"""Column expressions: bands, time parsing, elapsed time, geography and payload decoding."""
