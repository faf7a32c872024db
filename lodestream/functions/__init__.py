"""Column-level building blocks: JSON envelopes, Protobuf frames, text rules, ordering."""
