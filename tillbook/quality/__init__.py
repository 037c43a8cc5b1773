"""Data quality: detectors, table checks, payment reviews and corrections."""
