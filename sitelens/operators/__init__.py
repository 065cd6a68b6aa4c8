"""DataFrame transformations: cleaning, scoring, profiling, snapshots, geocoding and tracks."""
