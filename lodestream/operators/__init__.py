"""DataFrame-to-DataFrame operators: change streams, as-of lookups, routing, tables."""
