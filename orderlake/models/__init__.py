"""Models trained on warehouse data: cancellation risk, customer segment and daily revenue."""
