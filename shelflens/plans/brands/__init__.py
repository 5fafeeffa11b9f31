"""Brand analytics outside the main report: historical metrics for all brands and drill-downs for requested brands."""
