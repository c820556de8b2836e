"""Field weights, match rules and models trained on record pairs."""
