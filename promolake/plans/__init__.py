"""Runnable jobs: each reads tables from a folder, builds the plan and returns it."""
