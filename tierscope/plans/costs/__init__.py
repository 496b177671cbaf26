"""Current storage costs, chargeback, and recommendations for cheaper storage classes and lifecycle rules."""
