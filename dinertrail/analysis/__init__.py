"""Funnels, engagement comparisons, statistical tests, profiles and models over the warehouse table."""
