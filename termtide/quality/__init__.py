"""Data quality: post-load checks, and audits for issues those checks cannot detect."""
