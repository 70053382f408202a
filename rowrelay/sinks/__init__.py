"""Output sinks: keyed tables, append-only logs and external stores."""
