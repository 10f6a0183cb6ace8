"""DataFrame operators: transforms, routing, aggregates, windows, lateness, keyed state, alerts and caller code."""
