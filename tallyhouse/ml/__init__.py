"""Models for prediction, clustering, recommendation and explainability."""
