"""Data quality audits that report source errors and the resulting data loss in the model."""
