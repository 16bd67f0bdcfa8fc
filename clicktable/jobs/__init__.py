"""End-to-end batch jobs.

Each job takes an output folder and publishes its results there as a single version; see ``sources.versions``.
"""
