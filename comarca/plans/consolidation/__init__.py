"""Entity resolution: merge the records that describe the same cultural centre."""
