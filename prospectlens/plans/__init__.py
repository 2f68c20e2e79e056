"""Composed plans: the unified model, its reports and runnable jobs."""
