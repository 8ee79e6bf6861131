"""Statistical and machine learning models that complement the rule-based checks."""
