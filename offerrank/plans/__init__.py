"""Jobs that build labelled datasets, features and candidates from the raw tables."""
