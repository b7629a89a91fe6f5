"""DataFrame-to-DataFrame operators: bridge, typed telemetry, windows, ordered
sequences, offsets, device state, traffic statistics and rollup-table upkeep."""
