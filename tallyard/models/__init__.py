"""Models for fraud scoring, work duration, amount effects, card segmentation and geo clustering."""
