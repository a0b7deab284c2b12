"""What the lookup service answers: recommendations, history and statistics."""
