"""Structured Streaming jobs whose results do not depend on arrival order, batching or restarts.

Instalments and refunds can arrive months after their order, so no job sets a watermark.
"""
