"""Stateful streaming operators whose results do not depend on batch boundaries or restarts."""
