"""Models trained on warehouse data. Predictive models use only data before their cutoff, so they can be backtested."""
