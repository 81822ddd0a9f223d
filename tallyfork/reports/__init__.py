"""Sales, reconciliation and data-quality reports on the feeds and fact tables."""
