"""DataFrame operators: cleaning, labels, features, datasets, metrics, drift, scoring, explanations."""
