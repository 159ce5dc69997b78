"""The normalised data model: eight tables with shared geography dimensions."""
