"""Models for alert text and volume: classification, near-duplicate detection, template mining and forecasting."""
