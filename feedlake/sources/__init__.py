"""Sources: message envelopes, Avro container files and target table schemas."""
