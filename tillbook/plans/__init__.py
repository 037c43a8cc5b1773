"""Multi-step jobs that load, build, verify and publish the warehouse layers."""
