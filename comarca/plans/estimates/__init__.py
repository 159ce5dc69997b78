"""Statistical models for estimating expected supply and imputing missing values."""
