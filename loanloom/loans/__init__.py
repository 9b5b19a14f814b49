"""Consumer loan jobs and reports.

The two preprocessing pipelines intentionally produce different results. ``model_ready`` imputes
medians, repairs outliers and standardizes; ``history`` imputes zeros and modes, keeps raw
amounts and links each loan to the previous one.
"""
