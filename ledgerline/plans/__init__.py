"""Multi-stage jobs that chain operators and writes into refresh plans: billing runs,
lifecycle refreshes, quarantine, cleaning and the daily refresh."""
