"""Runnable jobs: each reads the input tables below a folder and returns its result."""
