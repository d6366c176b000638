"""Writers: CSV exports, per-station outputs and the keyed serving table."""
