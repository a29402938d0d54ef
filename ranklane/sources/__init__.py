"""Sources and sinks: table readers, wire decoding, the stored event log,
the item dimension, snapshots and published feature records."""
