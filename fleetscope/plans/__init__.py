"""Runnable jobs: read the fleet tables under a root folder and apply the analyses."""
