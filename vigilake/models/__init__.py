"""Models learned from logs and records: classifiers, clusters, forecasts, rules and templates."""
