"""The staging layer: business rules applied to the raw tables, and core business metrics."""
