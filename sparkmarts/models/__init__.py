"""Models trained on impressions. Per-site parameters stay in tables to scale with site count."""
