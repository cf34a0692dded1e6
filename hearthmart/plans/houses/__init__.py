"""House sales jobs: exploratory analysis, feature engineering, price modeling and validation."""
