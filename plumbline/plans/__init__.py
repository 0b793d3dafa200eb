"""Audit plans: the lazy graph of checks and scores, reports built on it, and run orchestration."""
