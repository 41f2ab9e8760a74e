"""Data quality: declarative checks, daily metrics, anomaly detection and source list audits."""
