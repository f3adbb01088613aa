"""Report generation from metrics: routing, prompts, model commentary, HTML rendering and the outbox.

Every step operates on a DataFrame with one row per report; no step loops over the reports.
"""
