"""Scoring models: training examples and features, classifiers, and the billing latency baseline."""
