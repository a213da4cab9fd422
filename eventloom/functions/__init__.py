"""Column expressions for strict JSON parsing, event times, message framing, Avro and event classification."""
