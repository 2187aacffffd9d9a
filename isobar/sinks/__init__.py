"""Writers: conforming to a declared schema, partitioned appends and overwrites,
staged replaces, JSON snapshots and quarantine tables."""
