"""Models trained on the logs. Predictive models are evaluated on later days against a baseline."""
