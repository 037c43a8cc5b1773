"""Models trained on the sales history and product catalog, for CRM and planning."""
