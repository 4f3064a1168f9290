"""Sales, customer and product analytics beyond the six standard reports."""
