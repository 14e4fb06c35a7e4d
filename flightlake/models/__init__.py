"""Models trained on the state history for imputation, clustering and anomaly detection.

Where possible, each model aggregates the history in a single pass and iterates on the small result.
"""
